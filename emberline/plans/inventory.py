"""List and open the datasets that jobs have written to a lake."""

from emberline.plans.sensors.batches import BY_EVENT_DATE
from emberline.plans.sensors.etl import CLEAN_LAYOUT, RAW_LAYOUT
from emberline.sources.dated import BY_DAY, BatchLayout, DatedStore
from emberline.sources.lake import Lake
from emberline.sources.location import Location
from emberline.sources.table import Table
from emberline.streaming.alerts import ALERT_LAYOUT, HOT_TIMES_LAYOUT
from emberline.streaming.live_credit import SCORED_LAYOUT
from emberline.streaming.live_readings import FEED_LAYOUT, HOURLY_LAYOUT
from emberline.streaming.matching import RESPONSE_LAYOUT, MATCH_LAYOUT

# All date-partitioned layouts used by jobs, and the directories that contain multiple datasets.
_LAYOUTS = [BatchLayout(), BY_DAY, BY_EVENT_DATE, RAW_LAYOUT, CLEAN_LAYOUT]
_LAYOUTS += [ALERT_LAYOUT, HOT_TIMES_LAYOUT, FEED_LAYOUT, HOURLY_LAYOUT]
_LAYOUTS += [SCORED_LAYOUT, RESPONSE_LAYOUT, MATCH_LAYOUT]
_DATASET_PREFIXES = ["models/", "quarantine/", "reports/"]


def list_datasets(lake: Lake) -> list[str]:
    """Return the sorted names of the lake's tables and date-partitioned stores."""
    names = (
        prefix + name
        for prefix in ["", *_DATASET_PREFIXES]
        for name in Location(lake.spark, lake.path(prefix)).names()
    )
    return sorted(name for name in names if lake.table(name).exists())


def open_dataset(lake: Lake, name: str) -> Table | DatedStore:
    """Open the named dataset as a table or date-partitioned store, based on its stored kind."""
    table = lake.table(name)
    kind = table.stored_kind()
    for dataset in (table, *(lake.dated(name, layout) for layout in _LAYOUTS)):
        if dataset.kind == kind:
            return dataset
    raise FileNotFoundError(f"no job has stored anything at {table.root}")
