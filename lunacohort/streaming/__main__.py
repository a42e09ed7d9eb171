"""Run a streaming job over a landing folder.

    python -m lunacohort.streaming reports --landing /data/landing --root /data/streams/current
    python -m lunacohort.streaming lines --landing /data/landing --root /data/streams/ingest --every 60

``reports`` keeps the current-incident table and its counts from Parquet files of report versions;
``lines`` ingests Parquet files of delivered lines. Every file in the landing folder counts. Without ``--every`` the job processes what has landed and stops; with
it, the job keeps polling. Either way it resumes from ``<root>/checkpoint``.
"""

from __future__ import annotations

import argparse

from lunacohort.session import build_session
from lunacohort.streaming.common import stream_folder
from lunacohort.streaming.current_table import CurrentTableBatches, keep_newest
from lunacohort.streaming.ingest_files import IngestBatches


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("kind", choices=["lines", "reports"])
    parser.add_argument("--landing", required=True)
    parser.add_argument("--root", required=True)
    parser.add_argument("--every", type=int, default=None, help="poll interval in seconds")
    parser.add_argument("--max-files", type=int, default=None)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"lunacohort-stream-{args.kind}", master=args.master)
    if args.kind == "reports":
        source = stream_folder(spark, args.landing, "crime_reports", args.max_files)
        writer = keep_newest(source).writeStream.outputMode("update").foreachBatch(CurrentTableBatches(args.root))
    else:
        source = stream_folder(spark, args.landing, "crime_report_lines", args.max_files)
        writer = source.writeStream.foreachBatch(IngestBatches(args.root))
    writer = writer.option("checkpointLocation", f"{args.root}/checkpoint")
    writer = (writer.trigger(processingTime=f"{args.every} seconds") if args.every
              else writer.trigger(availableNow=True))
    writer.start().awaitTermination()


if __name__ == "__main__":
    main()
