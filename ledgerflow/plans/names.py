"""Partner and product names: those valid at the time of a sale, and those that nearly agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import calendar_day, month_label
from ledgerflow.operators.joins import dimension
from ledgerflow.plans.metrics import AMOUNT_TYPE, line_amount, typed_sales
from ledgerflow.plans.sql_rules import decimal_sql, time_sql, whole_sql
from ledgerflow.session import dealt, staged

DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


# ---------------------------------------------------------------- names over time

def sales_by_name_at_sale(revenue: DataFrame, partner_names: DataFrame) -> DataFrame:
    """Monthly sales under the name that each partner bore on the day of the sale.

    Sales are summed per code and day before they meet the names, so even the largest partner is
    one row a day. Names and days then lie on one time line per code, along which the last name
    is carried forward. Of several entries for one day the one with the greatest number counts.
    """
    days = (typed_sales(revenue)
            .where(F.col("partner_code").isNotNull() & F.col("sale_time").isNotNull())
            .groupBy("partner_code", F.to_date("sale_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"),
                 F.sum(line_amount()).alias("amount")))
    entries = (partner_names.where(F.col("valid_from").rlike(DAY_PATTERN))
               .select("partner_code", calendar_day("valid_from").alias("day"), "partner", "entry")
               .where(F.col("partner_code").isNotNull() & F.col("day").isNotNull())
               .groupBy("partner_code", "day")
               .agg(F.max_by(F.struct("partner"), "entry").alias("name")))
    line = days.unionByName(entries, allowMissingColumns=True)
    # on one day the new name comes before the sales
    so_far = (Window.partitionBy("partner_code").orderBy("day", F.col("lines").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    named = line.withColumn("name", F.last("name", ignorenulls=True).over(so_far)).where(
        F.col("lines").isNotNull())
    return (named.groupBy(F.col("name.partner").alias("partner"), month_label("day").alias("month"))
            .agg(F.countDistinct("partner_code").alias("codes"), F.sum("lines").alias("lines"),
                 F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT_TYPE).alias("amount")))


_T, _W, _P = time_sql("date_sale"), whole_sql("count"), decimal_sql("price_deal")

SALES_BY_NAME_AT_SALE_SQL = f"""
WITH sales AS (
  SELECT partner_code, CAST({_T} AS DATE) AS day, {_W} AS units,
         CAST({_W} AS DECIMAL(19,0)) * {_P} AS amount
  FROM revenue WHERE partner_code IS NOT NULL AND {_T} IS NOT NULL),
names AS (
  SELECT partner_code, TRY_CAST(valid_from AS DATE) AS day, arg_max(ROW(partner), entry) AS name
  FROM partner_names
  WHERE regexp_full_match(valid_from, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND TRY_CAST(valid_from AS DATE) IS NOT NULL
  GROUP BY ALL),
named AS (
  SELECT s.*, (SELECT arg_max(n.name, n.day) FROM names n
               WHERE n.partner_code = s.partner_code AND n.day <= s.day)[1] AS partner
  FROM sales s)
SELECT partner, strftime(day, '%Y-%m') AS month, COUNT(DISTINCT partner_code) AS codes,
       COUNT(*) AS lines, CAST(COALESCE(SUM(units), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS amount
FROM named GROUP BY ALL
"""


# ---------------------------------------------------------------- names that nearly agree

#: An odd number, so that multiplying by it can be undone among 64-bit numbers.
_BASE = 0x9E3779B97F4A7C15
#: Hashes made at a time.
_AT_ONCE = 1 << 21


def _remainders(chars: np.ndarray) -> np.ndarray:
    """For texts of one length, hashes of each text without any none, one or two characters.

    A text's hash is the sum of its characters' numbers, each times a power of the base for its
    place. The sums up to every place therefore give the hash of any remainder at once.
    """
    rows, n = chars.shape
    back = np.uint64(pow(_BASE, -1, 1 << 64))
    powers = np.array([pow(_BASE, k, 1 << 64) for k in range(n)], dtype=np.uint64)
    mixed = (chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    sums = np.zeros((rows, n + 1), dtype=np.uint64)
    np.cumsum(mixed * powers, axis=1, out=sums[:, 1:])
    once = sums * back  # as after one missing character
    twice = once * back
    first, second = np.triu_indices(n, 1)
    before, after = sums[:, :-1] - once[:, 1:], once[:, :-1] - twice[:, 1:]
    return np.concatenate([sums[:, -1:], before + once[:, -1:],
                           before[:, first] + after[:, second] + twice[:, -1:]], axis=1)


def _name_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``key`` and ``id``: what is left of each name without up to two characters.

    Two texts that differ by at most two inserted, deleted or replaced characters share a key.
    """
    for batch in batches:
        texts, ids = batch["plain"].to_pylist(), batch["id"].to_numpy()
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        for n in np.unique(lengths).tolist():
            places = np.flatnonzero(lengths == n)
            step = max(1, _AT_ONCE // (1 + n * (n + 1) // 2))
            for start in range(0, len(places), step):
                some = places[start:start + step]
                text = "".join(texts[i] for i in some).encode("utf-32-le")
                keys = _remainders(np.frombuffer(text, dtype="<u4").reshape(len(some), n))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)),
                     pa.array(np.repeat(ids[some], keys.shape[1]))], names=["key", "id"])


def similar_names(names: DataFrame, most: int = 2) -> DataFrame:
    """Pairs of names of one kind that differ by at most ``most`` characters (2 or fewer).

    ``names`` holds ``kind`` and ``name``. Case and outer white space don't count. Each name is
    filed under what is left of it without any two of its characters; only names that meet under
    such a key are compared, so the work follows the pairs that are found, not all pairs. Long
    names have many keys: their number grows with the square of the length.
    """
    trimmed = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    stored = staged(names.where(F.col("name").isNotNull()).select("kind", "name").distinct()
                    .withColumn("plain", trimmed), "stored_names")
    plain = staged(stored.select("kind", "plain").distinct()
                   .withColumn("id", F.monotonically_increasing_id()), "plain_names")
    spread = plain.repartition(int(plain.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = dealt(spread.select("id", "plain").mapInArrow(_name_keys, "key bigint, id bigint"), "key")
    # nearly all keys belong to one name alone
    met = staged(keys.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key")))
                 .where(F.col("n") > 1).select("key", "id").distinct(), "shared_name_keys")
    met = (met.join(met.select("key", F.col("id").alias("other")), "key")
           .where(F.col("id") < F.col("other")).select("id", "other").distinct())
    one = plain.select("id", "kind", F.col("plain").alias("a"))
    two = plain.select(F.col("id").alias("other"), "kind", F.col("plain").alias("b"))
    distance = F.levenshtein("a", "b", most)
    near = (met.join(dimension(one), "id").join(dimension(two), ["other", "kind"])
            .withColumn("distance", distance).where(F.col("distance") >= 0)
            .select("kind", "a", "b", "distance"))
    same = (stored.groupBy("kind", "plain").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .select("kind", F.col("plain").alias("a"), F.col("plain").alias("b"),
                    F.lit(0).alias("distance")))
    first = stored.select("kind", F.col("plain").alias("a"), F.col("name").alias("x"))
    second = stored.select("kind", F.col("plain").alias("b"), F.col("name").alias("y"))
    pairs = near.union(same).join(first, ["kind", "a"]).join(second, ["kind", "b"])
    return (pairs.where((F.col("distance") > 0) | (F.col("x") < F.col("y")))
            .select("kind", F.least("x", "y").alias("name"), F.greatest("x", "y").alias("other_name"),
                    "distance"))
