"""Trailing-window behaviour features per transaction and per customer.

Frame semantics. For a transaction ``r`` of a customer and a window of
length ``w``, the frame holds that customer's transactions with
``txn_time > t_r - w`` and ``(txn_time, transaction_id) <= (t_r, id_r)``: a
row exactly ``w`` earlier is out, and of rows sharing ``t_r`` only those with
a smaller or equal id are in. A plain ``RANGE`` frame on the time would take
both edges the other way, so rows are ordered by a decimal key
``micros + seq * 1e-9`` where ``seq`` is the row's position in
``(txn_time, transaction_id)`` order, and frames use ``RANGE BETWEEN
(w_micros - 0.5) PRECEDING AND CURRENT ROW``. The key is unique, so the
current row has no peers, and the half-microsecond shift excludes exactly the
rows at ``t_r - w``.

Partitioning. A customer's history is cut into time buckets of
``bucket_seconds`` (by default the longest window) and each bucket is one
window partition. Every row is also copied into the following buckets whose
start lies less than the longest window after it (one copy when the bucket is
as long as the window), so each bucket holds every row its own rows' frames
need. Only a bucket's own rows are emitted. A customer holding a large share
of all rows is therefore spread over as many tasks as its history has
buckets, instead of landing in one task; smaller buckets spread it further
at the price of more copies.

Cost. Distinct counts and merchant concentration are differences of running
totals (``UNBOUNDED PRECEDING`` frames, updated incrementally, plus per-merchant
lag, lead and range counts), so they cost O(1) per row however full the frame,
and are exact integers. Counts, ratios and amounts are worked out while each
customer's rows pass in order (``frame_totals``), without copies; customers with
many rows are spread over tasks in short blocks (``block_frames``).

Features that need the previous transaction's value (velocity changes) take it
from the same pass. For a customer in blocks, a block's first row takes it from
the last row of the previous non-empty block, found on a small per-block table.
The whole-history z-score joins per-customer statistics through time buckets, so
no join groups a whole busy customer into one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import epoch_micros
from riskloom.operators.block_frames import block_frames, std_of
from riskloom.operators.frame_totals import running_frames
from riskloom.session import stored

# Window length units: hours, days, weeks and "months" of 30 days.
WINDOW_UNIT_SECONDS = {"h": 3600, "d": 86400, "w": 7 * 86400, "m": 30 * 86400}
DEFAULT_WINDOWS = ("1h", "6h", "24h", "7d", "30d")
DAY_SECONDS = 86400
# Up to here one task takes a customer's rows in order, which costs less than blocks.
BUSY_ROWS = 10_000

FAMILIES = ("count", "velocity", "amount", "volatility", "zscore", "calendar", "pattern",
            "amount_velocity", "distinct", "concentration")

_WINDOW_RE = re.compile(r"^\s*(\d+)\s*([hdwm])\s*$")


def parse_window(spec: str | tuple[str, int]) -> tuple[str, int]:
    """``'24h'`` -> ``('24h', 86400)``. Units h, d, w and m (m is 30 days)."""
    if isinstance(spec, tuple):
        name, seconds = spec
        return str(name), int(seconds)
    m = _WINDOW_RE.match(str(spec))
    if not m:
        raise ValueError(f"window {spec!r}: expected a number and one of h, d, w, m")
    n, unit = int(m.group(1)), m.group(2)
    if n <= 0:
        raise ValueError(f"window {spec!r}: length must be positive")
    return f"{n}{unit}", n * WINDOW_UNIT_SECONDS[unit]


def parse_windows(windows: Iterable[str | tuple[str, int]] | None) -> list[tuple[str, int]]:
    """Parse a window list; an empty or missing list means the default windows."""
    specs = list(windows or ())
    if not specs:
        specs = list(DEFAULT_WINDOWS)
    return [parse_window(s) for s in specs]


class _Cols:
    def __init__(self, customer: str, time: str, txn_id: str, amount: str,
                 merchant: str, category: str):
        self.customer, self.time, self.txn_id = customer, time, txn_id
        self.amount, self.merchant, self.category = amount, merchant, category


def _q(name: str) -> str:
    return f"`{name}`"


def _sliding(expr: str, c: _Cols, w_seconds: int) -> Column:
    bound = f"{w_seconds * 1_000_000 - 1}.5"
    return F.expr(f"{expr} OVER (PARTITION BY {_q(c.customer)}, `_pb` ORDER BY `_k` "
                  f"RANGE BETWEEN {bound} PRECEDING AND CURRENT ROW)")


def _before(expr: str, c: _Cols, w_seconds: int) -> Column:
    """Aggregate over the customer's rows at or before ``t_r - w``."""
    bound = f"{w_seconds * 1_000_000 - 1}.5"
    return F.expr(f"{expr} OVER (PARTITION BY {_q(c.customer)}, `_pb` ORDER BY `_k` "
                  f"RANGE BETWEEN UNBOUNDED PRECEDING AND {bound} PRECEDING)")


def _upto(expr: str, c: _Cols) -> Column:
    return F.expr(f"{expr} OVER (PARTITION BY {_q(c.customer)}, `_pb` ORDER BY `_k` "
                  f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")


def _per_key(expr: str, c: _Cols, key: str, frame: str = "") -> Column:
    """Window over one customer bucket's rows with the same value of ``key``."""
    return F.expr(f"{expr} OVER (PARTITION BY {_q(c.customer)}, `_pb`, {_q(key)} ORDER BY `_k` {frame})")


def _bound(w_seconds: int) -> str:
    return f"{w_seconds * 1_000_000 - 1}.5"


def _distinct_in_frame(c: _Cols, key: str, w_seconds: int) -> dict[str, Column]:
    """Columns giving the number of distinct non-null ``key`` values in each frame.

    Within a frame, every occurrence of a value except its last has a
    successor in the frame, so ``distinct = n - #{p in frame: next(p) <= r}``.
    Splitting that count by whether ``p`` left the frame before or after its
    successor arrived turns it into running sums of per-row flags:
    ``distinct(r) = n(r) - H(r) + D(r) + C(r)`` with ``H`` the rows up to r that
    have a predecessor, ``D`` those whose predecessor is at least ``w``
    earlier, and ``C`` the rows at or before ``t_r - w`` whose successor comes
    less than ``w`` later. Each term is an incremental window, so the cost per
    row does not grow with the frame.
    """
    w_us = w_seconds * 1_000_000
    us, has = F.col("_us"), F.col(key).isNotNull()
    prev_us = _per_key("lag(`_us`)", c, key)
    next_us = _per_key("lead(`_us`)", c, key)
    return {
        f"_dh_{key}_{w_seconds}": F.when(has & prev_us.isNotNull(), 1).otherwise(0),
        f"_dd_{key}_{w_seconds}": F.when(has & (prev_us <= us - F.lit(w_us)), 1).otherwise(0),
        f"_dc_{key}_{w_seconds}": F.when(has & (next_us < us + F.lit(w_us)), 1).otherwise(0),
    }


def _distinct_count(c: _Cols, key: str, w_seconds: int) -> Column:
    n = _frame_count(f"count({_q(key)})", c, w_seconds)
    h = F.coalesce(_upto(f"sum(`_dh_{key}_{w_seconds}`)", c), F.lit(0))
    d = F.coalesce(_upto(f"sum(`_dd_{key}_{w_seconds}`)", c), F.lit(0))
    cc = F.coalesce(_before(f"sum(`_dc_{key}_{w_seconds}`)", c, w_seconds), F.lit(0))
    return (n - h + d + cc).cast("long")


def _square_counts_in_frame(c: _Cols, key: str, w_seconds: int) -> dict[str, Column]:
    """Per-row terms for the sum over values of (count in frame)^2.

    With ``P_m`` the rows of value ``m`` up to ``r`` and ``E_m`` those at or
    before ``t_r - w``, the frame count is ``P_m - E_m``, so
    ``sum_m (P_m - E_m)^2 = S1 - 2 T + S3``: ``S1`` and ``S3`` add ``2 A_i + 1``
    (``A_i`` = earlier rows with the same value) over rows up to r and over the
    excluded prefix; ``T = sum_m P_m E_m`` counts same-value pairs and splits
    into per-row counts ``a_i`` (same-value rows at least ``w`` before ``i``)
    summed up to r and ``b_e`` (same-value rows less than ``w`` after ``e``)
    summed over the prefix. All exact integer running sums.
    """
    has = F.col(key).isNotNull()
    bound = _bound(w_seconds)
    first_sq = (2 * (_per_key("row_number()", c, key) - 1) + 1)
    before = _per_key("count(1)", c, key, f"RANGE BETWEEN UNBOUNDED PRECEDING AND {bound} PRECEDING")
    after = _per_key("count(1)", c, key, f"RANGE BETWEEN UNBOUNDED PRECEDING AND {bound} FOLLOWING")
    return {
        f"_sq_{key}_{w_seconds}": F.when(has, first_sq).otherwise(0).cast("long"),
        f"_sa_{key}_{w_seconds}": F.when(has, before).otherwise(0).cast("long"),
        f"_sb_{key}_{w_seconds}": F.when(has, after).otherwise(0).cast("long"),
    }


def _square_count_sum(c: _Cols, key: str, w_seconds: int) -> Column:
    sq, sa, sb = (f"`_sq_{key}_{w_seconds}`", f"`_sa_{key}_{w_seconds}`", f"`_sb_{key}_{w_seconds}`")
    s1 = F.coalesce(_upto(f"sum({sq})", c), F.lit(0))
    s3 = F.coalesce(_before(f"sum({sq})", c, w_seconds), F.lit(0))
    t = (F.coalesce(_upto(f"sum({sa})", c), F.lit(0))
         + F.coalesce(_before(f"sum({sb})", c, w_seconds), F.lit(0)))
    return (s1 - 2 * t + s3).cast("long")


def _frame_count(expr: str, c: _Cols, w_seconds: int) -> Column:
    """Exact count or integer sum over the frame, as a difference of running totals."""
    return (F.coalesce(_upto(expr, c), F.lit(0))
            - F.coalesce(_before(expr, c, w_seconds), F.lit(0))).cast("long")


def busy_customers(txns: DataFrame, window_seconds: int, busy_rows: int, c: _Cols) -> DataFrame | None:
    """Customers with over ``busy_rows`` rows in a stretch of ``window_seconds``, or None if there are none.

    There are fewer of them than rows divided by ``busy_rows``, so their ids are a small table.
    """
    stretch = F.floor(epoch_micros(c.time) / F.lit(window_seconds * 1_000_000))
    busy = stored(txns.groupBy(c.customer, stretch).count().where(F.col("count") > busy_rows).select(c.customer).distinct(),
                  "busy_customers")
    return None if busy.isEmpty() else busy


def _from_frame(name: str) -> Column:
    """A helper column of ``trailing_features``, such as ``_sum_7d``, from the totals in ``_f_7d``."""
    kind, window = name.removeprefix("_").split("_")
    frame = F.col(f"_f_{window}")
    some = frame["n"] > 0
    return {"n": frame["rows"], "nv": frame["n"], "sum": F.when(some, frame["total"]), "amvsum": F.when(some, frame["total"]),
            "max": frame["high"], "std": std_of(frame), "wkn": frame["weekend"], "ntn": frame["night"]}[kind]


def calendar_columns(time_col: str = "txn_time") -> dict[str, Column]:
    """Calendar flags of a naive timestamp (no zone shift).

    ``day_of_week`` is 0 for Monday to 6 for Sunday; weekend is 5 and 6; night
    is hours 22, 23 and 0-5; business hours are 9-17 on any day.
    """
    t = F.col(time_col)
    hour = F.hour(t)
    dow = F.weekday(t)
    return {
        "hour_of_day": hour.cast("int"),
        "day_of_week": dow.cast("int"),
        "day_of_month": F.dayofmonth(t).cast("int"),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0).cast("int"),
        "is_night": F.when((hour >= 22) | (hour <= 5), 1).otherwise(0).cast("int"),
        "is_business_hours": F.when((hour >= 9) & (hour <= 17), 1).otherwise(0).cast("int"),
    }


def add_calendar_features(df: DataFrame, time_col: str = "txn_time") -> DataFrame:
    return df.withColumns(calendar_columns(time_col))


def bucketed_frames(txns: DataFrame, max_window_seconds: int, bucket_seconds: int | None,
                    c: _Cols) -> DataFrame:
    """Copy rows into their time bucket and the buckets whose frames reach back to them.

    Adds ``_us`` (epoch micros), ``_ob`` (own bucket), ``_pb`` (partition
    bucket), ``_own`` and the ordering key ``_k``.
    """
    b_us = int(bucket_seconds or max_window_seconds) * 1_000_000
    w_us = int(max_window_seconds) * 1_000_000
    us = F.col("_us")
    df = (txns.withColumn("_us", epoch_micros(c.time))
          .withColumn("_ob", F.floor(us / F.lit(b_us)).cast("long"))
          .withColumn("_pb", F.explode(F.sequence(
              F.col("_ob"), F.floor((us + F.lit(w_us - 1)) / F.lit(b_us)).cast("long"))))
          .withColumn("_own", F.col("_pb") == F.col("_ob")))
    seq_w = Window.partitionBy(c.customer, "_pb").orderBy(F.col(c.time), F.col(c.txn_id))
    df = df.withColumn("_seq", F.row_number().over(seq_w))
    key = (F.col("_us").cast("decimal(28,9)")
           + F.col("_seq").cast("decimal(28,9)") * F.lit(1e-9).cast("decimal(10,9)"))
    return df.withColumn("_k", key.cast("decimal(28,9)"))


def _carry_previous(df: DataFrame, c: _Cols, cols: Sequence[str]) -> DataFrame:
    """Add ``_prev_<col>`` (value at the customer's previous row) and ``_has_prev``.

    Inside a bucket the previous row is the window lag. A bucket's first row
    takes the last row of the customer's previous non-empty bucket, read from
    a table with one row per (customer, bucket).
    """
    w = Window.partitionBy(c.customer, "_pb").orderBy("_k")
    out = df.withColumn("_lag_seen", F.lag(F.lit(True)).over(w))
    for col in cols:
        out = out.withColumn(f"_lag_{col}", F.lag(F.col(col)).over(w))
    last = (df.groupBy(c.customer, "_pb")
            .agg(F.max_by(F.struct(*[F.col(x) for x in cols]), F.col("_k")).alias("_last")))
    bw = Window.partitionBy(c.customer).orderBy("_pb")
    carry = (last.withColumn("_carry", F.lag("_last").over(bw))
             .select(c.customer, "_pb", "_carry"))
    out = out.join(carry, [c.customer, "_pb"], "left")
    first = F.col("_lag_seen").isNull()
    out = out.withColumn("_has_prev", ~first | F.col("_carry").isNotNull())
    for col in cols:
        out = out.withColumn(f"_prev_{col}",
                             F.when(first, F.col("_carry")[col]).otherwise(F.col(f"_lag_{col}")))
    return out.drop("_lag_seen", "_carry", *[f"_lag_{x}" for x in cols])


def _with_customer_stats(df: DataFrame, own_rows: DataFrame, c: _Cols) -> DataFrame:
    """Join whole-history mean and sample std of amount per customer.

    Statistics come from a partially aggregated ``groupBy(customer)`` over the
    bucketed rows, which are already partitioned by (customer, bucket), so no
    second scan of the transactions is needed. They reach the rows through the
    (customer, bucket) keys, so a hot customer is never gathered into one task.
    """
    stats = (own_rows.groupBy(c.customer)
             .agg(F.avg(c.amount).alias("_hist_mean"),
                  F.stddev_samp(c.amount).alias("_hist_std")))
    keys = own_rows.select(c.customer, "_pb").distinct()
    keyed = keys.join(stats, c.customer, "inner")
    return df.join(keyed, [c.customer, "_pb"], "left")


def trailing_features(txns: DataFrame, windows: Iterable[str | tuple[str, int]] | None = None,
                      families: Iterable[str] = FAMILIES, *,
                      customer_col: str = "customer_id", time_col: str = "txn_time",
                      id_col: str = "transaction_id", amount_col: str = "amount",
                      merchant_col: str = "merchant_id", category_col: str = "merchant_category",
                      pattern_min_seconds: int = DAY_SECONDS,
                      distinct_merchant_windows: Iterable[str] = ("7d", "30d"),
                      distinct_category_windows: Iterable[str] = ("30d",),
                      concentration_windows: Iterable[str] = ("30d",),
                      amount_velocity_windows: Iterable[str] = ("7d", "30d"),
                      bucket_seconds: int | None = None, busy_rows: int = BUSY_ROWS,
                      keep_columns: Iterable[str] = ()) -> DataFrame:
    """Trailing-window features per transaction, one row per input row.

    ``families`` picks what to compute:

    * ``count``: ``txn_count_{w}``, rows in the frame (null amounts count).
    * ``velocity``: ``txn_velocity_change_{w} = (n - prev) / prev``, ``prev``
      being the count at the previous transaction, 1 for the first.
    * ``amount``: ``avg_``, ``max_``, ``std_``, ``total_amount_{w}`` over
      non-null amounts; std is the sample std, 0 below two values.
    * ``volatility``: ``spending_cv_{w} = std / mean``; 1 for a zero mean, 0
      with no amount; a negative mean keeps its sign.
    * ``zscore``: ``amount_zscore`` against the customer's whole history.
    * ``calendar``: hour, weekday and day flags.
    * ``pattern``: ``weekend_ratio_{w}``, ``night_ratio_{w}`` for windows of at
      least ``pattern_min_seconds``.
    * ``amount_velocity``: ``amount_velocity_change_{w}`` on the trailing total,
      0 without a previous row or when the previous total is 0.
    * ``distinct``: ``unique_merchants_{w}``, ``unique_categories_{w}``.
    * ``concentration``: ``merchant_concentration_{w}`` (Herfindahl index of
      merchant shares) and ``merchant_diversity_score``.

    Counts, ratios and amounts of customers with over ``busy_rows`` rows in a window come
    from ``block_frames``, with the same results.

    The input must already be clean (``clean_transactions``). Output keeps the
    id, customer, time and ``keep_columns``, then the features.
    """
    fams = set(families)
    unknown = fams - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown feature families: {sorted(unknown)}")
    wins = parse_windows(windows)
    c = _Cols(customer_col, time_col, id_col, amount_col, merchant_col, category_col)
    needed = {customer_col, time_col, id_col}
    if fams & {"amount", "volatility", "zscore", "amount_velocity"}:
        needed.add(amount_col)
    if fams & {"distinct", "concentration"}:
        needed.add(merchant_col)
    merch_w = [parse_window(w) for w in distinct_merchant_windows] if "distinct" in fams else []
    cat_w = [parse_window(w) for w in distinct_category_windows] if "distinct" in fams else []
    conc_w = [parse_window(w) for w in concentration_windows] if "concentration" in fams else []
    amv_w = [parse_window(w) for w in amount_velocity_windows] if "amount_velocity" in fams else []
    if cat_w:
        needed.add(category_col)
    missing = sorted(needed - set(txns.columns))
    if missing:
        raise ValueError(f"transactions lack columns {missing}")
    keep = [k for k in keep_columns if k not in (customer_col, time_col, id_col)]
    base = txns.select(*sorted(needed | set(keep)))

    all_windows = wins + merch_w + cat_w + conc_w + amv_w
    max_w = max(s for _, s in all_windows)
    cal = calendar_columns(time_col)
    feats: list[str] = []
    helpers: dict[str, Column] = {}
    running: dict[str, Column] = {}
    for name, s in merch_w:
        helpers.update(_distinct_in_frame(c, merchant_col, s))
        running[f"unique_merchants_{name}"] = _distinct_count(c, merchant_col, s)
    for name, s in cat_w:
        helpers.update(_distinct_in_frame(c, category_col, s))
        running[f"unique_categories_{name}"] = _distinct_count(c, category_col, s)
    for name, s in conc_w:
        helpers.update(_square_counts_in_frame(c, merchant_col, s))
        running[f"_msq_{name}"] = _square_count_sum(c, merchant_col, s)
        running[f"_mn_{name}"] = _frame_count(f"count({_q(merchant_col)})", c, s)
    own = base
    if running:
        own = (bucketed_frames(base, max_w, bucket_seconds, c).withColumns(helpers).withColumns(running)
               .filter(F.col("_own")).select(*base.columns, *running))

    cols: list[str] = []
    if fams & {"count", "velocity", "pattern"}:
        cols += [f"_n_{name}" for name, _ in wins]
    if fams & {"amount", "volatility"}:
        cols += [f"_{kind}_{name}" for name, _ in wins for kind in ("nv", "sum", "max", "std")]
    cols += [f"_amvsum_{name}" for name, _ in amv_w]
    if "pattern" in fams:
        cols += [f"_{kind}_{name}" for name, s in wins if s >= pattern_min_seconds for kind in ("wkn", "ntn")]
    carry = [f"_n_{name}" for name, _ in wins] if "velocity" in fams else []
    carry += [f"_amvsum_{name}" for name, _ in amv_w]
    if cols or "zscore" in fams:
        # Stored, since several steps read these rows.
        own = stored(own, "trailing_input")
    busy = busy_customers(own, max_w, busy_rows, c) if cols else None
    if "zscore" in fams:
        keyed = own.withColumn("_pb", F.floor(epoch_micros(time_col) / F.lit((bucket_seconds or max_w) * 1_000_000)))
        own = _with_customer_stats(keyed, keyed.select(c.customer, "_pb", amount_col), c).drop("_pb")
    if cols:
        flags = {"_wk": cal["is_weekend"], "_nt": cal["is_night"]} if "pattern" in fams else {}
        given = own.columns
        own = own.withColumns({"_us": epoch_micros(time_col), **flags})
        if amount_col in needed:
            own = own.withColumn(amount_col, F.col(amount_col).cast("double"))
        names = {"customer_col": customer_col, "id_col": id_col, "value_col": amount_col if amount_col in needed else None}
        usual = own if busy is None else own.join(busy, customer_col, "left_anti")
        found = running_frames(usual, cols, dict(wins + amv_w), carry, **names)
        if busy is not None:
            frames = block_frames(own.join(busy, customer_col, "left_semi"), sorted({*wins, *amv_w}), **names)
            frames = frames.select(*given, "_pb", "_k", *[_from_frame(name).alias(name) for name in cols])
            if carry:
                frames = _carry_previous(stored(frames, "busy_rows"), c, carry)
            found = found.drop("_us", *flags).unionByName(frames.drop("_pb", "_k"))
        own = found

    out_cols: dict[str, Column] = {}
    if "count" in fams:
        for name, _ in wins:
            out_cols[f"txn_count_{name}"] = F.col(f"_n_{name}")
            feats.append(f"txn_count_{name}")
    if "amount" in fams or "volatility" in fams:
        for name, _ in wins:
            nv = F.col(f"_nv_{name}")
            avg = F.when(nv > 0, F.col(f"_sum_{name}") / nv)
            std = F.coalesce(F.col(f"_std_{name}"), F.lit(0.0))
            if "amount" in fams:
                out_cols[f"avg_amount_{name}"] = avg
                out_cols[f"max_amount_{name}"] = F.col(f"_max_{name}")
                out_cols[f"std_amount_{name}"] = std
                out_cols[f"total_amount_{name}"] = F.col(f"_sum_{name}")
                feats += [f"avg_amount_{name}", f"max_amount_{name}", f"std_amount_{name}",
                          f"total_amount_{name}"]
            if "volatility" in fams:
                cv = (F.when(avg.isNull(), F.lit(0.0))
                      .when(avg == 0, F.lit(1.0))
                      .otherwise(std / avg))
                out_cols[f"spending_cv_{name}"] = cv
                feats.append(f"spending_cv_{name}")
    if "pattern" in fams:
        for name, s in wins:
            if s >= pattern_min_seconds:
                n = F.col(f"_n_{name}")
                out_cols[f"weekend_ratio_{name}"] = F.col(f"_wkn_{name}") / n
                out_cols[f"night_ratio_{name}"] = F.col(f"_ntn_{name}") / n
                feats += [f"weekend_ratio_{name}", f"night_ratio_{name}"]
    for name, _ in merch_w:
        out_cols[f"unique_merchants_{name}"] = F.col(f"unique_merchants_{name}")
        feats.append(f"unique_merchants_{name}")
    for name, _ in cat_w:
        out_cols[f"unique_categories_{name}"] = F.col(f"unique_categories_{name}")
        feats.append(f"unique_categories_{name}")
    for name, _ in conc_w:
        n = F.col(f"_mn_{name}")
        hhi = F.when(n > 0, F.col(f"_msq_{name}") / (n * n))
        out_cols[f"merchant_concentration_{name}"] = hhi
        out_cols["merchant_diversity_score" if len(conc_w) == 1
                 else f"merchant_diversity_score_{name}"] = F.lit(1.0) - hhi
        feats.append(f"merchant_concentration_{name}")
        feats.append("merchant_diversity_score" if len(conc_w) == 1
                     else f"merchant_diversity_score_{name}")
    if "calendar" in fams:
        for k, v in cal.items():
            out_cols[k] = v
            feats.append(k)
    own = own.withColumns(out_cols)

    if carry:
        vel: dict[str, Column] = {}
        if "velocity" in fams:
            for name, _ in wins:
                prev = F.when(F.col("_has_prev"), F.col(f"_prev__n_{name}")).otherwise(F.lit(1))
                vel[f"txn_velocity_change_{name}"] = (
                    (F.col(f"_n_{name}") - prev) / prev).cast("double")
                feats.append(f"txn_velocity_change_{name}")
        for name, _ in amv_w:
            cur = F.coalesce(F.col(f"_amvsum_{name}"), F.lit(0.0))
            prev = F.coalesce(F.col(f"_prev__amvsum_{name}"), F.lit(0.0))
            vel[f"amount_velocity_change_{name}"] = F.when(
                F.col("_has_prev") & (prev != 0), (cur - prev) / prev).otherwise(F.lit(0.0))
            feats.append(f"amount_velocity_change_{name}")
        own = own.withColumns(vel)
    if "zscore" in fams:
        sd = F.when(F.col("_hist_std").isNull() | (F.col("_hist_std") == 0), F.lit(1.0)) \
            .otherwise(F.col("_hist_std"))
        z = (F.col(amount_col) - F.col("_hist_mean")) / sd
        own = own.withColumn("amount_zscore", F.coalesce(z, F.lit(0.0)))
        feats.append("amount_zscore")
    return own.select(id_col, customer_col, time_col, *keep, *feats)


def rolling_time_agg(txns: DataFrame, window: str | tuple[str, int] = "6h", agg: str = "mean",
                     min_periods: int = 1, *, customer_col: str = "customer_id",
                     time_col: str = "txn_time", id_col: str = "transaction_id",
                     value_col: str = "amount", bucket_seconds: int | None = None,
                     busy_rows: int = BUSY_ROWS, out_col: str = "value") -> DataFrame:
    """One trailing aggregate of ``value_col`` per row, null below ``min_periods`` values.

    ``agg`` is one of mean, sum, max, min, std (sample) or count; nulls are
    skipped and only non-null values count towards ``min_periods``.
    """
    aggs = {"mean": "avg", "sum": "sum", "max": "max", "min": "min", "std": "stddev_samp",
            "count": "count"}
    if agg not in aggs:
        raise ValueError(f"aggregate {agg!r}: expected one of {sorted(aggs)}")
    name, s = parse_window(window)
    c = _Cols(customer_col, time_col, id_col, value_col, "", "")
    base = stored(txns.select(id_col, customer_col, time_col, value_col), "trailing_input")
    busy = busy_customers(base, s, busy_rows, c)
    df = bucketed_frames(base if busy is None else base.join(busy, customer_col, "left_anti"), s, bucket_seconds, c)
    v = _q(value_col)
    nv = _frame_count(f"count({v})", c, s)
    value = nv.cast("double") if agg == "count" else _sliding(f"{aggs[agg]}({v})", c, s)
    df = df.withColumn(out_col, F.when(nv >= F.lit(min_periods), value.cast("double")))
    out = df.filter(F.col("_own")).select(id_col, customer_col, time_col, out_col)
    if busy is None:
        return out
    timed = base.join(busy, customer_col, "left_semi").withColumn("_us", epoch_micros(time_col))
    frame = F.col("_f_w")
    value = {"mean": frame["mean"], "sum": frame["total"], "max": frame["high"], "min": frame["low"], "std": std_of(frame),
             "count": frame["n"].cast("double")}[agg]
    kept = F.when(frame["n"] >= min_periods, value if agg == "count" else F.when(frame["n"] > 0, value))
    return out.unionByName(block_frames(timed, [("w", s)], customer_col=customer_col, id_col=id_col, value_col=value_col)
                           .select(id_col, customer_col, time_col, kept.alias(out_col)))


def customer_summary(txns: DataFrame, windows: Iterable[str] = ("24h", "7d"), *,
                     customer_col: str = "customer_id", time_col: str = "txn_time",
                     id_col: str = "transaction_id", amount_col: str = "amount") -> DataFrame:
    """Each customer's features at their latest transaction, plus account age.

    The latest row is the greatest time, the smallest id among ties; windows
    end there, not at a common date. ``account_age_days`` is the whole days
    from the first to the last transaction. Only the latest row's frames are
    computed, as partially aggregated sums, so a hot customer costs one row per task.
    """
    wins = [parse_window(w) for w in windows]
    rows = txns.select(F.col(customer_col).alias("_c"), F.col(time_col).alias("_t"), F.col(id_col).alias("_i"),
                       F.col(amount_col).alias("_a"))
    order = F.struct((-epoch_micros("_t")).alias("t"), F.col("_i").alias("i"))
    latest = rows.groupBy("_c").agg(F.min_by("_i", order).alias("_last_id"), F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    own = rows.join(latest, "_c").where((F.col("_t") < F.col("_last")) | (F.col("_i") == F.col("_last_id")))
    sums = {}
    for name, seconds in wins:
        inside = epoch_micros("_t") > epoch_micros("_last") - F.lit(seconds * 1_000_000)
        amount = F.when(inside, F.col("_a"))
        sums |= {f"txn_count_{name}": F.count(F.when(inside, 1)), f"total_amount_{name}": F.sum(amount),
                 f"avg_amount_{name}": F.avg(amount), f"max_amount_{name}": F.max(amount),
                 f"std_amount_{name}": F.coalesce(F.stddev_samp(amount), F.lit(0.0))}
    found = own.groupBy("_c", "_last_id", "_first", "_last").agg(*[value.alias(name) for name, value in sums.items()])
    names = sorted(sums, key=lambda name: not name.startswith("txn_count"))
    return found.select(
        F.col("_c").alias(customer_col), F.col("_last_id").alias(id_col), F.col("_last").alias(time_col), *names,
        F.timestamp_diff("DAY", F.col("_first"), F.col("_last")).cast("long").alias("account_age_days"))
