"""Native expressions over whole texts and over the arrays derived from them."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(column: str) -> Column:
    """A column as valid text, empty where it is null."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """The text with A to Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_fraction(column: str) -> Column:
    """A number from 0 to 1 that looks random but depends on the value alone."""
    return F.xxhash64(column) / 2.0**64 + 0.5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if a lambda in ``body`` refers to it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column, step: int = 1) -> Column:
    """The array ``0, step, 2 * step, ...`` below ``count``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array()
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of non-negative numbers.

    The stride doubles with each pass, which takes n log n steps. Appending to an accumulator
    would copy it every time and take n squared.
    """

    def widen(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(start: Column) -> Column:
        passes = index_range(F.length(F.bin(F.size(start))))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), start, widen
        )

    return let(values.cast("array<int>"), scan)


def replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span ``(start, end, mark)`` of code points replaced by its mark.

    Spans that overlap are replaced together, by the mark of the first.
    """

    def rewrite(ordered: Column, reach: Column, points: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # The byte order mark keeps the decoder from taking the text's own U+FEFF for one.
            piece = F.substring(points, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), piece), "UTF-32")

        def up_to(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(
                span.start >= done, F.concat(between(done, span.start), span.mark)
            )

        head = F.array_join(F.transform(ordered, up_to), "")
        return F.concat(head, between(F.array_max(reach), F.length(text)))

    def with_reach(ordered: Column) -> Column:
        # In UTF-32 a slice costs its own length, not its distance from the start.
        return let(
            prefix_scan(ordered.getField("end"), F.greatest),
            lambda reach: let(
                F.encode(text, "UTF-32"), lambda points: rewrite(ordered, reach, points)
            ),
        )

    return F.when(F.size(spans) > 0, let(F.sort_array(spans), with_reach)).otherwise(
        text
    )


def with_struct_fields(
    rows: DataFrame, record: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as the columns ``names``, replacing any so named.

    The struct is unpacked by a generator, so a later filter on a field does not compute it again.
    """
    fresh = [f"_{name}_" + "_" * max(map(len, rows.columns)) for name in names]
    widened = rows.select("*", F.inline(F.array(record)).alias(*fresh)).drop(*names)
    return widened.withColumnsRenamed(dict(zip(fresh, names)))
