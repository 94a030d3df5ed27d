"""Commands for the streaming jobs."""

from functools import partial

from emberline.cli.options import CommandRegistry, Run, lake, option, target
from emberline.streaming import (
    alerts,
    landing,
    live_credit,
    live_readings,
    matching,
    staged_etl,
)

command = CommandRegistry()

every = option("--every", help="keep running at this interval, such as '1 minute'")

# Maps each stream name to its start function and input tables.
STREAMS = {
    "extract": (staged_etl.start_extract, ["sensor_logs"]),
    "transform": (staged_etl.start_transform, []),
    "load": (staged_etl.start_load, []),
    "files": (landing.start_file_ingest, ["sensor_files"]),
    "clean": (live_readings.start_clean_feed, ["sensor_logs"]),
    "hourly": (live_readings.start_hourly_figures, ["sensor_logs"]),
    "latest": (live_readings.start_latest_board, ["sensor_logs"]),
    "alerts": (alerts.start_alerts, ["sensor_logs"]),
    "scoring": (live_credit.start_scoring, ["applicants"]),
    "updates": (live_credit.start_score_updates, ["score_updates"]),
    "matching": (matching.start_matching, ["applicants", "score_updates"]),
}


@command(
    option("name", choices=STREAMS),
    option("--data", help="folder of input tables; not needed to transform or load"),
    lake,
    every,
    target,
)
def stream(ctx: Run) -> None:
    """Resume a stream and process the data that has arrived since its last run."""
    start_stream, input_tables = STREAMS[ctx.args.name]
    if input_tables and not ctx.args.data:
        raise ValueError(f"the stream {ctx.args.name} needs --data")
    if ctx.database:
        if start_stream is not staged_etl.start_load:
            raise ValueError("only the stream load can end in a database")
        start_stream = partial(start_stream, database=ctx.database)
    start_stream(
        ctx.lake, *map(ctx.stream, input_tables), every=ctx.args.every
    ).awaitTermination()


@command(
    option("folder", help="where JSON-array files are delivered"), lake, every, target
)
def watch_folder(ctx: Run) -> None:
    """Ingest each new file in a landing folder into the readings table exactly once, via CSV."""
    query = landing.start_folder_etl(
        ctx.lake, ctx.args.folder, ctx.args.every, ctx.database
    )
    query.awaitTermination()
