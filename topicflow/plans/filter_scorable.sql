-- Decoded records that carry a sentence (an empty one counts).
WITH r AS (
    SELECT kafka_partition, kafka_offset, value,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
    FROM tweet_messages WHERE value IS NOT NULL
),
d AS (
    SELECT kafka_partition, kafka_offset,
           CASE WHEN is_object THEN json_extract_string(value, '$.id') END AS id,
           CASE WHEN is_object THEN json_extract_string(value, '$.sentence') END AS sentence,
           CASE WHEN is_object THEN json_extract_string(value, '$.original') END AS original
    FROM r
)
SELECT kafka_partition, kafka_offset, id, sentence, original FROM d WHERE sentence IS NOT NULL
