"""Tell rows that stand in a list of keys from the others, without sending all rows through a shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.linked_groups import filed

#: Bits of one row of the bitmap, and the most rows it has (32 MB in all).
ROW_BITS = 1 << 15
MOST_ROWS = 1 << 13


def _marked(docs: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, its ``key``, and as ``marked`` whether a bitmap of the listed keys has its bit.

    The bitmap goes to every task; it has 64 bits for each key and 32 MB at most. All listed keys are marked, and a few others.
    """
    rows = 1 << min(int(math.log2(MOST_ROWS)), max(0, math.ceil(math.log2(max(1, listed.count()) * 64 / ROW_BITS))))

    def place(x: Column) -> Column:
        return F.pmod(x, F.lit(rows * ROW_BITS))

    own = place(F.col("key"))
    bitmap = listed.groupBy(F.shiftright(own, 15).alias("at")).agg(F.bitmap_construct_agg(own.bitwiseAND(ROW_BITS - 1)).alias("bits"))
    # Columns travel as one, so that their names can't clash.
    marked = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key")) \
        .join(F.broadcast(bitmap), F.shiftright(own, 15) == F.col("at"), "left")
    byte = F.conv(F.hex(F.substring("bits", (F.shiftright(own, 3).bitwiseAND(ROW_BITS // 8 - 1) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return marked.select("row", "key", F.coalesce(F.getbit(byte, own.bitwiseAND(7).cast("int")) == 1, F.lit(False)).alias("marked"))


def parted(docs: DataFrame, key: Column, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` whose ``key`` isn't in ``listed``, and those whose key is; both with all columns of ``docs``.

    ``key`` is a 64-bit hash and never NULL; ``listed`` is a written table with such hashes in ``key``, which may repeat. Rows without a bit in the
    bitmap of listed keys stay where they are; only the others are joined with the
    list. A list of over a few hundred million keys fills the bitmap, and then more rows are joined, with the same result.
    """
    marked = _marked(docs, key, listed)
    maybe, keys = marked.where("marked").select("row", "key"), listed.select("key")
    others = marked.where("not marked").select("row").unionByName(maybe.join(keys, "key", "left_anti").select("row"))
    return others.select("row.*"), maybe.join(keys, "key", "left_semi").select("row.*")


def listed_rows(docs: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``docs`` whose ``key`` is in ``listed``, with all their columns, for lists of any length that may hold most rows.

    ``key`` is a column of 64-bit hashes without NULL, as in ``parted``. Only keys are shuffled to find those that have a bit in the bitmap without being listed. They are
    few, so that nearly all rows stay where they are.
    """
    strangers = filed(_marked(docs.select(key), F.col(key), listed).where("marked").select("key").distinct().join(listed.select("key"), "key", "left_anti"))
    return parted(_marked(docs, F.col(key), listed).where("marked").select("row.*"), F.col(key), strangers)[0]
