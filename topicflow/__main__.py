"""Run the news classifier application (``spark-submit topicflow/__main__.py ...``).

Builds the balanced sets, tunes and saves the news model, evaluates it on the
held-out news lines and the labelled posts, then classifies the message topic
until stopped (or, with --replay, to the end of the topic-record table).
The session comes from spark-submit; ``spark.checkpoint.dir`` must be set.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from topicflow.plans.application import StreamSettings, run


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="topicflow", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of the Parquet input tables")
    parser.add_argument("--model", required=True, help="model folder (new versions are added to it)")
    parser.add_argument("--corpus", help="folder of class folders of text files to learn from, instead of the lines table")
    parser.add_argument("--saved-model", action="store_true", help="classify with the newest saved model, without training")
    parser.add_argument("--output", required=True, help="folder for stream checkpoints and file output")
    parser.add_argument("--bootstrap-servers", help="Kafka brokers; without them the topic table is replayed")
    parser.add_argument("--source-topic", default="tweet")
    parser.add_argument("--result-topic", default="result")
    parser.add_argument("--quarantine-topic", default="quarantine")
    parser.add_argument("--interval", default="2 seconds", help="micro-batch interval")
    parser.add_argument("--replay", action="store_true", help="stop at the end of the available records")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("topicflow").getOrCreate()
    trigger = {"availableNow": True} if args.replay else {"processingTime": args.interval}
    settings = StreamSettings(
        bootstrap_servers=args.bootstrap_servers,
        source_topic=args.source_topic,
        result_topic=args.result_topic,
        quarantine_topic=args.quarantine_topic,
        trigger=trigger,
    )
    run(spark, args.tables, args.model, args.output, settings, train=not args.saved_model, corpus_folder=args.corpus)


if __name__ == "__main__":
    main()
