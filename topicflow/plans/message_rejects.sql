-- Records that cannot be scored, with the first reason that applies.
WITH r AS (
    SELECT kafka_partition, kafka_offset, value,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
    FROM tweet_messages
),
d AS (
    SELECT kafka_partition, kafka_offset, value,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN NOT is_object THEN 'bad_json'
                WHEN (CASE WHEN is_object THEN json_extract_string(value, '$.sentence') END) IS NULL THEN 'no_sentence'
           END AS reason
    FROM r
)
SELECT kafka_partition, kafka_offset, value, reason FROM d WHERE reason IS NOT NULL
