-- The labelled posts with a DOUBLE label.
SELECT CAST(label AS DOUBLE) AS label, sentence FROM labelled_tweets
