"""Ordered operations within a key that stay balanced when one key holds a large share of rows.

A window partitioned by the key alone sends all rows of a hot device to one task. These operators
partition their windows by (key, time bucket) instead, so a task holds one bucket of one key, and
stitch buckets together through a small per-(key, bucket) summary table. That summary has one row
per bucket, so the only window over a whole key runs on a few rows per day of history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _bucketed(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(BUCKET, bucket)


def _attach(rows: DataFrame, per_bucket: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row to its (key, bucket) summary.

    Every (key, bucket) of ``rows`` has a summary row, so an inner join loses nothing; the keys
    match null-safely, so no NOT NULL filter is inferred for one side only and both sides keep
    reading the same shuffle.
    """
    renamed = per_bucket
    for i, k in enumerate([*keys, BUCKET]):
        renamed = renamed.withColumnRenamed(k, f"_jk{i}")
    cond = [rows[k].eqNullSafe(renamed[f"_jk{i}"]) for i, k in enumerate([*keys, BUCKET])]
    return rows.join(renamed, cond, "inner").drop(*[f"_jk{i}" for i in range(len(keys) + 1)])


def _ordered_struct(order: list[str], cols: list[str]) -> Column:
    """A struct that sorts by ``order`` and carries ``cols`` (field names never clash)."""
    return F.struct(*[F.col(o).alias(f"_o_{i}") for i, o in enumerate(order)],
                    *[F.col(c).alias(f"_v_{c}") for c in cols])


def with_previous(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix+col`` holding ``col`` of the previous row by ``order`` within ``keys``.

    ``order`` must be unique within a key; ``bucket`` must not decrease along ``order`` (a day or
    an hour of the ordering time). The first row of a key gets NULLs.
    """
    b = _bucketed(df, bucket)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = b.withColumn("_pos_in_bucket", F.row_number().over(w)) \
        .withColumn("_bucket_last", F.last(_ordered_struct(order, cols)).over(whole))
    for c in cols:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    # The bucket's last row comes from the same window pass, so the summary shares its shuffle
    # and the input is read once.
    last = out.groupBy(*keys, BUCKET).agg(F.first("_bucket_last").alias("_last"))
    carry = last.select(*keys, BUCKET, F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"))
    out = _attach(out, carry, keys)
    first = F.col("_pos_in_bucket") == 1
    for c in cols:
        out = out.withColumn(prefix + c, F.when(first, F.col("_carry").getField(f"_v_{c}"))
                             .otherwise(F.col(prefix + c)))
    return out.drop("_pos_in_bucket", "_bucket_last", "_carry", BUCKET)


def with_next(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
              cols: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix+col`` holding ``col`` of the next row by ``order`` within ``keys``."""
    b = _bucketed(df, bucket)
    wf = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    whole = wf.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = b.withColumn("_pos", F.row_number().over(wf)).withColumn("_size", F.count(F.lit(1)).over(whole)) \
        .withColumn("_bucket_first", F.first(_ordered_struct(order, cols)).over(whole))
    out = out.withColumn("_pos_from_end", F.col("_size") - F.col("_pos") + 1)
    for c in cols:
        out = out.withColumn(prefix + c, F.lead(c).over(wf))
    first = out.groupBy(*keys, BUCKET).agg(F.first("_bucket_first").alias("_first"))
    carry = first.select(*keys, BUCKET, F.lead("_first").over(
        Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carry"))
    out = _attach(out, carry, keys)
    last = F.col("_pos_from_end") == 1
    for c in cols:
        out = out.withColumn(prefix + c, F.when(last, F.col("_carry").getField(f"_v_{c}"))
                             .otherwise(F.col(prefix + c)))
    return out.drop("_pos", "_size", "_pos_from_end", "_bucket_first", "_carry", BUCKET)


def with_position(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  weight: str | None = None, name: str = "pos") -> DataFrame:
    """Add the 1-based running position (or running weight) of each row within ``keys``.

    The position of a row is the total weight of earlier buckets of its key, from a small
    cumulative window over bucket totals, plus its running weight inside its own bucket.
    """
    b = _bucketed(df, bucket)
    wcol = F.col(weight) if weight else F.lit(1)
    spec = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    out = b.withColumn("_in_bucket", F.sum(wcol).over(spec.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_bucket_weight", F.sum(wcol).over(
            spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    totals = out.groupBy(*keys, BUCKET).agg(F.first("_bucket_weight").alias("_bucket_total"))
    offsets = totals.select(*keys, BUCKET, F.coalesce(F.sum("_bucket_total").over(
        Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    out = _attach(out, offsets, keys)
    return out.withColumn(name, (F.col("_offset") + F.col("_in_bucket")).cast("long")) \
        .drop("_in_bucket", "_bucket_weight", "_offset", BUCKET)


def with_context(df: DataFrame, keys: list[str], order: list[str], bucket: Column, cols: list[str],
                 weight: str | None = None, prefix: str = "prev_") -> DataFrame:
    """``with_previous`` and ``with_position`` in one pass, plus ``total`` (the key's whole weight).

    One aggregate summarises each (key, bucket): its last row and its weight. One window over those
    summaries per key carries the previous bucket's last row, the weight of earlier buckets and
    the key's total; the rows themselves are windowed per (key, bucket) only.
    """
    b = _bucketed(df, bucket)
    wcol = F.col(weight) if weight else F.lit(1)
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = b.withColumn("_pos_in_bucket", F.row_number().over(w)) \
        .withColumn("_in_bucket", F.sum(wcol).over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_bucket_last", F.last(_ordered_struct(order, cols)).over(whole)) \
        .withColumn("_bucket_weight", F.sum(wcol).over(whole))
    for c in cols:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    # Bucket summaries come from the same window pass, so they share its shuffle.
    summary = out.groupBy(*keys, BUCKET).agg(F.first("_bucket_last").alias("_last"),
                                            F.first("_bucket_weight").alias("_weight"))
    by_key = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = summary.select(
        *keys, BUCKET, F.lag("_last").over(by_key).alias("_carry"),
        F.coalesce(F.sum("_weight").over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_weight").over(Window.partitionBy(*keys)).alias("total"))
    out = _attach(out, carry, keys)
    first = F.col("_pos_in_bucket") == 1
    for c in cols:
        out = out.withColumn(prefix + c, F.when(first, F.col("_carry").getField(f"_v_{c}"))
                             .otherwise(F.col(prefix + c)))
    out = out.withColumn("pos", (F.col("_offset") + F.col("_in_bucket")).cast("long"))
    return out.drop("_pos_in_bucket", "_in_bucket", "_bucket_last", "_bucket_weight", "_carry", "_offset", BUCKET)


# Spans of a rolling window that are kept together. Only the last one is copied, as context of what follows.
SPANS = 8


def _span_bucket(ts: str, span_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(SPANS * span_seconds * 1_000_000))


def overlapping(df: DataFrame, keys: list[str], ts: str, span_seconds: int) -> DataFrame:
    """Bring rows of a key and ``SPANS`` spans together, with the rows of the span before them, for ``rolling_over``."""
    home = _span_bucket(ts, span_seconds)
    last = F.pmod(F.unix_micros(F.col(ts)), F.lit(SPANS * span_seconds * 1_000_000)) > (SPANS - 1) * span_seconds * 1_000_000
    return df.withColumn(BUCKET, F.explode(F.when(last, F.array(home, home + 1)).otherwise(F.array(home)))).repartition(*keys, BUCKET)


def rolling_over(df: DataFrame, keys: list[str], ts: str, span_seconds: int, sums: list[str]) -> DataFrame:
    """Add ``rolling_`` sums over (t - span, t] to ``overlapping`` rows and drop the copies among them."""
    w = Window.partitionBy(*keys, BUCKET).orderBy("_us").rangeBetween(-(span_seconds * 1_000_000 - 1), 0)
    out = df.withColumn("_us", F.unix_micros(F.col(ts)))
    out = out.withColumns({"rolling_" + c: F.sum(c).over(w) for c in sums})
    return out.where(F.col(BUCKET) == _span_bucket(ts, span_seconds)).drop("_us", BUCKET)


def rolling_sum(df: DataFrame, keys: list[str], ts: str, span_seconds: int, sums: list[str],
                count_col: str) -> DataFrame:
    """For each row, sum ``sums`` and ``count_col`` over rows of its key with time in (ts - span, ts]."""
    return rolling_over(overlapping(df, keys, ts, span_seconds), keys, ts, span_seconds, [count_col, *sums])


def asof_last(keys_df: DataFrame, events: DataFrame, key: str, ts: str, event_ts: str,
              tie: str, payload: list[str], bucket_of) -> DataFrame:
    """For each (key, ts) row of ``keys_df`` (repeats kept), the last event of the same key with
    event_ts <= ts.

    Events are ordered by (event_ts, tie); the result adds a struct column ``asof`` holding the
    event's ``event_ts``, ``tie`` and ``payload`` fields, NULL when no event qualifies. Probes and
    events are merged into one time-ordered sequence per (key, bucket); the last event of earlier
    buckets is carried in from a per-bucket summary. No pairs of rows are formed.
    """
    ev_struct = F.struct(F.col(event_ts).alias("_t"), F.col(tie).alias("_tie"),
                         *[F.col(p) for p in payload])
    probes = keys_df.select(F.col(key).alias("_k"), F.col(ts).alias("_t"), F.lit(1).alias("_kind"),
                            F.lit(None).cast("long").alias("_tie"),
                            F.lit(None).cast(events.select(ev_struct.alias("e")).schema["e"].dataType)
                            .alias("_ev"))
    evs = events.select(F.col(key).alias("_k"), F.col(event_ts).alias("_t"), F.lit(0).alias("_kind"),
                        F.col(tie).cast("long").alias("_tie"), ev_struct.alias("_ev"))
    merged = probes.unionByName(evs).withColumn(BUCKET, bucket_of(F.col("_t")))
    w = (Window.partitionBy("_k", BUCKET).orderBy("_t", "_kind", "_tie")
         .rowsBetween(Window.unboundedPreceding, 0))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged = merged.withColumn("_in_bucket", F.last("_ev", ignorenulls=True).over(w)) \
        .withColumn("_bucket_ev", F.last("_ev", ignorenulls=True).over(whole))
    # The bucket's last event comes from the same window pass, sharing its shuffle.
    per_bucket = merged.groupBy("_k", BUCKET).agg(F.first("_bucket_ev").alias("_bucket_last"))
    carry = per_bucket.select("_k", BUCKET, F.last("_bucket_last", ignorenulls=True).over(
        Window.partitionBy("_k").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    out = (_attach(merged, carry, ["_k"]).where(F.col("_kind") == 1)
           .select(F.col("_k").alias(key), F.col("_t").alias(ts),
                   F.coalesce("_in_bucket", "_carry").alias("asof")))
    return out
