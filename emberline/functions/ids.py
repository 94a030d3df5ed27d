"""Canonical formats for sensor and customer ids."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract, repeat, when

from emberline.schemas import MAX_ID_LENGTH


@dataclass(frozen=True)
class IdFormat:
    """An id format: a prefix followed by a number zero-padded to at least `min_digits`."""

    prefix: str
    min_digits: int = 1

    def format(self, number: Column) -> Column:
        """Format `number` as an id. Longer numbers are never truncated, and nulls propagate."""
        digits = number.cast("string")
        padding = repeat(lit("0"), self.min_digits - length(digits))
        return concat(lit(self.prefix), padding, digits)

    def parse(self, raw_id: Column) -> Column:
        """Parse the id's number, ignoring case, padding and surrounding spaces; null if invalid."""
        pattern = rf"(?i)\A *{re.escape(self.prefix)}(\d{{1,18}}) *\z"
        return when(
            raw_id.rlike(pattern), regexp_extract(raw_id, pattern, 1).cast("long")
        )


SENSOR_ID = IdFormat("SENSOR_")
CUSTOMER_ID = IdFormat("C", min_digits=3)


def exceeds_max_id_length(entity_id: Column) -> Column:
    """Return whether an id is too long for the stored id columns; false for null."""
    return entity_id.isNotNull() & (length(entity_id) > MAX_ID_LENGTH)
