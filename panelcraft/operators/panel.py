"""Dense month x shop x item panel and its time-series features.

Layout decision: after the raw daily rows are pre-aggregated to one row per
(period, shop, item) and checkpointed, everything is hash-partitioned by
``item_id`` exactly once.
Every later step is keyed by a superset of ``item_id`` -- the grid join (with a
broadcast shop side), the zero-filling union, the pair lags (shop, item), the
item-level group means (period, item, ...) and the trend baselines (item) -- so
Spark reuses that partitioning and the whole feature panel costs one shuffle of
pre-aggregated rows.  An item's panel holds at most periods x shops rows, so a
best-selling item does not create a hot partition: its raw-row volume is folded
away by the map-side partial aggregation before the first shuffle.

Low-cardinality group means (per period, per shop, per category, per city ...)
come from the pre-aggregated sales alone: the grid's rows of a group are counted as
active shops times sold items, so the panel is built once.  The results are tiny
(bounded by the fixed shop and category tables), size-checked and broadcast back,
which keeps the item layout intact.

Lags are taken by period *value* with a RANGE frame, never by row position, and
always through the pair's own earlier row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions.numeric import (
    clip,
    days_in_month,
    first_non_null,
    month_of_period,
    relative_delta,
)
from panelcraft.operators.dimensions import category_attributes, shop_attributes
from panelcraft.session import (
    DEFAULT_BROADCAST_ROWS,
    materialize,
    row_count_at_most,
    shuffle_partitions,
)
from panelcraft.sources.tables import read_table

PERIOD, SHOP, ITEM = "date_block_num", "shop_id", "item_id"
KEYS = [PERIOD, SHOP, ITEM]
TARGET = "item_cnt_month"
HORIZON = 34
TARGET_LAGS = (1, 2, 3, 6, 12)
TREND_LAGS = (1, 2, 3, 4, 5, 6, 12)
CLIP_LO, CLIP_HI = 0.0, 20.0
# Sums of a pair's daily rows: value without sales, and type.
MEASURES = {"cnt_raw": (0.0, "double"), "price_sum": (None, "double"), "price_n": (0, "long")}

# Group-mean families: stem -> grouping columns besides the period.
GROUP_MEANS: dict[str, tuple[str, ...]] = {
    "date": (),
    "date_item": (ITEM,),
    "date_shop": (SHOP,),
    "date_cat": ("item_category_id",),
    "date_cat_shop": ("item_category_id", SHOP),
    "date_type": ("type",),
    "date_item_type": (ITEM, "type"),
    "date_city": ("shop_city",),
    "date_item_city": (ITEM, "shop_city"),
    "date_shoptype": ("shop_type",),
    "date_item_shoptype": (ITEM, "shop_type"),
    "date_shopitem": (SHOP, ITEM),
}


# Columns fixed by the item itself: grouping by (item, one of these) equals
# grouping by the item alone, so they never need a window of their own.
ITEM_ATTRIBUTES = frozenset({"item_category_id", "type", "subtype", "type_code", "subtype_code"})

# Every window below is partitioned item first (then period or shop), so
# windows whose keys extend one another can share one in-partition sort.


def pair_window() -> Window:
    return Window.partitionBy(ITEM, SHOP).orderBy(PERIOD)


def item_window() -> Window:
    return Window.partitionBy(ITEM).orderBy(PERIOD)


def whole_pair() -> Window:
    """All rows of the pair (same spec as the lags, so no extra sort)."""
    return pair_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def whole_item() -> Window:
    """All rows of the item (same spec as the per-period item windows)."""
    return item_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def item_period() -> Window:
    """Rows of the item in the current row's period (peers in period order)."""
    return item_window().rangeBetween(Window.currentRow, Window.currentRow)


def lag_by_period(c: Column | str, k: int) -> Column:
    """Value of ``c`` on the same pair's row exactly ``k`` periods earlier (NULL if none)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.max(c).over(pair_window().rangeBetween(-k, -k))


@dataclass
class SalesTables:
    daily: DataFrame
    products: DataFrame
    categories: DataFrame
    shops: DataFrame
    requests: DataFrame


def load_sales_tables(spark: SparkSession, base_dir: str) -> SalesTables:
    return SalesTables(
        daily=read_table(spark, base_dir, "daily_sales"),
        products=read_table(spark, base_dir, "products"),
        categories=read_table(spark, base_dir, "categories"),
        shops=read_table(spark, base_dir, "shops"),
        requests=read_table(spark, base_dir, "forecast_requests"),
    )


def pair_period_totals(daily: DataFrame) -> DataFrame:
    """One row per (period, shop, item) present in the daily feed.

    cnt_raw is the unclipped sum of daily counts (NULL counts as 0); the price
    sum and count keep every non-NULL price so item-level mean prices can be
    rebuilt exactly later.  Partial aggregation runs map-side, so a hot item
    is reduced before any shuffle.
    """
    return daily.groupBy(PERIOD, SHOP, ITEM).agg(
        F.sum(F.coalesce(F.col("item_cnt_day"), F.lit(0.0))).alias("cnt_raw"),
        F.sum("item_price").alias("price_sum"),
        F.count("item_price").alias("price_n"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def expand_by_period(
    items_p: DataFrame, shops_p: DataFrame, n_partitions: int, max_broadcast_rows: int
) -> DataFrame:
    """Cross active shops with sold items inside each period.

    The join key (period) has very few values, so a shuffle join would put a
    whole period in one task.  The shop side is normally tiny and broadcast;
    if it is not, items are salted across ``n_partitions`` buckets and the shop
    side is replicated once per bucket so the work still spreads evenly.
    """
    if row_count_at_most(shops_p, max_broadcast_rows):
        return items_p.join(F.broadcast(shops_p), PERIOD)
    salt = F.pmod(F.xxhash64(ITEM), F.lit(n_partitions))
    salted_items = items_p.withColumn("_salt", salt)
    salted_shops = shops_p.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1))))
    grid = salted_items.join(salted_shops, [PERIOD, "_salt"]).drop("_salt")
    return grid.repartition(n_partitions, ITEM)


class SalesPanel:
    """Builds the grid, the dense panel, the horizon rows and their features."""

    def __init__(
        self,
        tables: SalesTables,
        horizon: int = HORIZON,
        n_partitions: int | None = None,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        prices: bool = True,
    ) -> None:
        """Without ``prices`` no shuffle carries the price columns; jobs that only look at counts need none."""
        self.t = tables
        self.spark = tables.daily.sparkSession
        self.horizon = horizon
        self.n = n_partitions or shuffle_partitions(self.spark)
        self.max_broadcast_rows = max_broadcast_rows
        self.measures = list(MEASURES) if prices else ["cnt_raw"]
        self._totals: DataFrame | None = None
        self._active_shops: DataFrame | None = None
        self._panel: DataFrame | None = None
        self._attached: DataFrame | None = None

    # ---- base tables -------------------------------------------------
    @property
    def stored_totals(self) -> DataFrame:
        """Pair-period totals, checkpointed: a lost executor re-reads them instead of rescanning the raw feed."""
        if self._totals is None:
            self._totals = materialize(pair_period_totals(self.t.daily).select(*KEYS, *self.measures))
        return self._totals

    @property
    def totals(self) -> DataFrame:
        """Pair-period totals, hash-partitioned by item.

        A materialised table does not report its partitioning to the planner, so the stored
        totals are re-hashed by item on read, and the later steps build on that.  Uses that
        need the same columns in one plan share the exchange; each other use moves every row again.
        """
        return self.stored_totals.repartition(self.n, ITEM)

    @property
    def active_shops(self) -> DataFrame:
        """(period, shop) for every shop with sales in the period.

        Read from the totals as they are stored: each partition then passes on its few
        different shops, where a re-hash by item would first move every row.
        """
        if self._active_shops is None:
            self._active_shops = materialize(self.stored_totals.select(PERIOD, SHOP).distinct())
        return self._active_shops

    def grid(self) -> DataFrame:
        """(period, shop, item) for every shop and item active in the same period."""
        items_p = self.totals.select(PERIOD, ITEM).distinct()
        return expand_by_period(items_p, self.active_shops, self.n, self.max_broadcast_rows).select(*KEYS)

    def _unsold(self) -> list[Column]:
        """The measures of a pair without sales."""
        return [F.lit(value).cast(kind).alias(name) for name, (value, kind) in MEASURES.items() if name in self.measures]

    def dense(self) -> DataFrame:
        """Grid rows with the clipped monthly count (0 when the pair did not sell).

        Zero rows for the whole grid are unioned with the real totals and summed
        per key; both inputs share the item partitioning, so no shuffle.
        """
        zeros = self.grid().select(*KEYS, *self._unsold())
        sales = self.totals.select(*KEYS, *self.measures)
        summed = zeros.unionByName(sales).groupBy(*KEYS).agg(*[F.sum(m).alias(m) for m in self.measures])
        return summed.withColumn(TARGET, clip(F.col("cnt_raw"), CLIP_LO, CLIP_HI))

    @property
    def panel(self) -> DataFrame:
        """Dense panel plus one horizon row per request (count 0).

        Kept lazy on purpose: it is the largest intermediate, and inside one plan
        it stays hash-partitioned by item, so every feature window runs without
        another shuffle.

        Columns: keys, item_cnt_month, ID (NULL on history rows), cnt_raw and,
        with prices, price_sum and price_n.
        """
        if self._panel is None:
            history = self.dense().select(
                *KEYS, TARGET, F.lit(None).cast("long").alias("ID"), *self.measures
            )
            future = self.t.requests.repartition(self.n, ITEM).select(
                F.lit(self.horizon).cast("int").alias(PERIOD),
                F.col(SHOP),
                F.col(ITEM),
                F.lit(0.0).alias(TARGET),
                F.col("ID"),
                *self._unsold(),
            )
            self._panel = history.unionByName(future)
        return self._panel

    # ---- dimensions --------------------------------------------------
    def item_dims(self) -> DataFrame:
        cats = category_attributes(self.t.categories)
        return self.t.products.select(ITEM, "item_category_id").join(
            F.broadcast(cats), "item_category_id", "left"
        )

    @property
    def attached(self) -> DataFrame:
        """Panel with category, category type, city and shop type attached."""
        if self._attached is None:
            items = self.item_dims()
            shops = F.broadcast(shop_attributes(self.t.shops))
            self._attached = (
                self.panel.join(items, ITEM, "left").join(shops, SHOP, "left")
            )
        return self._attached

    # ---- group means -------------------------------------------------
    def with_group_means(self, df: DataFrame, stems: list[str]) -> DataFrame:
        """Attach the unlagged mean count per (period, group) as ``_m_<stem>``.

        Groups containing the item are evaluated as windows inside the item
        partitioning.  All other groupings are computed together from the
        totals of the finest grouping, checkpointed, size-checked once and
        broadcast back; ``df`` must hold the rows of ``attached``.  A NULL group value forms no group
        and its rows get NULL.
        """
        window_cols: list[Column] = []
        small = []
        # Longest window specs first: Spark stacks windows in order of first
        # appearance, and a sort by (item, period, city) also serves the
        # (item, period) windows placed above it.
        for stem in sorted(stems, key=lambda st: -len(_extra_keys(GROUP_MEANS[st]))):
            keys = GROUP_MEANS[stem]
            if stem == "date_shopitem":
                window_cols.append(F.col(TARGET).alias(f"_m_{stem}"))
            elif ITEM in keys:
                rest = _extra_keys(keys)
                spec = (
                    Window.partitionBy(ITEM).orderBy(PERIOD, *rest).rangeBetween(Window.currentRow, Window.currentRow)
                    if rest else item_period()
                )
                mean = F.avg(TARGET).over(spec)
                window_cols.append(F.when(_all_present(keys), mean).alias(f"_m_{stem}"))
            else:
                small.append(stem)
        if small:
            means = self._small_group_means(small)
            for stem in small:
                keys = list(GROUP_MEANS[stem])
                part = means.where(F.col("_stem") == stem).select(
                    PERIOD, *[F.col(f"_k_{k}").alias(k) for k in keys], F.col("_mean").alias(f"_m_{stem}")
                )
                df = df.join(part, [PERIOD, *keys], "left")
        if window_cols:
            df = df.select("*", *window_cols)
        return df

    def group_totals(self) -> DataFrame:
        """Sum and number of panel rows per period, category and shop, without building the panel.

        Every shop active in a period meets every item sold in it, so a category has its sold
        items as rows in each active shop.  Attributes of categories and shops are attached.
        """
        products = self.t.products.select(ITEM, "item_category_id")
        key = [PERIOD, SHOP, "item_category_id"]
        nothing, none, one = F.lit(0.0).alias("_sum"), F.lit(0).cast("long"), F.lit(1).cast("long")
        # An item counts once a period, at the first shop that sold it, so one pass over the sales
        # gives their sums and the number of sold items.
        first_shop = F.row_number().over(Window.partitionBy(ITEM, PERIOD).orderBy(SHOP)) == 1
        sales = self.totals.select(
            *KEYS, clip(F.col("cnt_raw"), CLIP_LO, CLIP_HI).alias("_sum"), none.alias("_n"), first_shop.cast("long").alias("_items")
        )
        asked = self.t.requests.select(
            F.lit(self.horizon).cast("int").alias(PERIOD), SHOP, ITEM, nothing, one.alias("_n"), none.alias("_items")
        )
        described = sales.join(products, ITEM, "left").unionByName(asked.join(products, ITEM, "left"))
        sums = described.groupBy(*key).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"), F.sum("_items").alias("_items"))
        sums = materialize(sums)  # few rows, read twice below
        sold = sums.groupBy(PERIOD, "item_category_id").agg(F.sum("_items").alias("_n")).where(F.col("_n") > 0)
        grid = sold.join(self.active_shops, PERIOD).select(*key, nothing, "_n")
        totals = grid.unionByName(sums.drop("_items")).groupBy(*key).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        categories, shops = category_attributes(self.t.categories), shop_attributes(self.t.shops)
        return totals.join(F.broadcast(categories), "item_category_id", "left").join(F.broadcast(shops), SHOP, "left")

    def _small_group_means(self, stems: list[str]) -> DataFrame:
        key_cols = sorted({k for stem in stems for k in GROUP_MEANS[stem]})
        # All groupings are sums over the finest one, so only its few rows are copied once per grouping.
        finest = self.group_totals()
        types = dict(finest.dtypes)
        entries = []
        for stem in stems:
            keys = GROUP_MEANS[stem]
            fields = [F.lit(stem).alias("_stem")] + [
                (F.col(k) if k in keys else F.lit(None).cast(types[k])).alias(f"_k_{k}") for k in key_cols
            ]
            entries.append(F.when(_all_present(keys), F.struct(*fields)))
        exploded = finest.select(PERIOD, "_sum", "_n", F.explode(F.array(*entries)).alias("_g")).where(F.col("_g").isNotNull())
        mean = F.try_divide(F.sum("_sum"), F.sum("_n"))
        means = exploded.groupBy(PERIOD, "_g").agg(mean.alias("_mean")).select(PERIOD, "_g.*", "_mean")
        means = materialize(means)
        return F.broadcast(means) if row_count_at_most(means, self.max_broadcast_rows) else means


def _extra_keys(keys) -> list[str]:
    """Grouping keys besides the item and the attributes the item fixes."""
    return [k for k in keys if k != ITEM and k not in ITEM_ATTRIBUTES]


def _all_present(keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


# ---- feature expressions (all evaluated over the item-partitioned panel) ----
# A row forecast ``ahead`` months ahead sees the periods up to its own minus ``ahead``:
# its lags count from the month after those.

def target_lag_columns(lags=TARGET_LAGS, ahead: int = 1) -> list[Column]:
    return [lag_by_period(TARGET, k + ahead - 1).alias(f"{TARGET}_lag_{k}") for k in lags]


def group_mean_lag_columns(stems: list[str], lags=TARGET_LAGS, ahead: int = 1) -> list[Column]:
    return [
        lag_by_period(f"_m_{stem}", k + ahead - 1).alias(f"{stem}_avg_item_cnt_lag_{k}")
        for stem in stems
        for k in lags
    ]


def _trend(lagged: list[Column], base: Column) -> Column:
    return first_non_null([relative_delta(x, base) for x in lagged], 0.0)


def _baseline_rows(window: Window, past_only: bool, ahead: int = 1) -> Window:
    """The rows that a trend is measured against: all of the window, or those of earlier periods."""
    if past_only:
        return window.rangeBetween(Window.unboundedPreceding, -ahead)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def price_trend_column(lags=TREND_LAGS, past_only: bool = False, ahead: int = 1) -> Column:
    """Item's lagged monthly mean price against its mean price of all periods, or of earlier ones."""
    per_month = item_period()
    all_time = _baseline_rows(item_window(), past_only, ahead)
    month_price = F.try_divide(F.sum("price_sum").over(per_month), F.sum("price_n").over(per_month))
    base = F.try_divide(F.sum("price_sum").over(all_time), F.sum("price_n").over(all_time))
    return _trend([lag_by_period(month_price, k + ahead - 1) for k in lags], base).alias("delta_price_lag")


def item_sales_trend_column(lags=TREND_LAGS, past_only: bool = False, ahead: int = 1) -> Column:
    """Item's lagged mean monthly count against its mean count of all periods, or of earlier ones."""
    month_mean = F.avg(TARGET).over(item_period())
    base = F.avg(TARGET).over(_baseline_rows(item_window(), past_only, ahead))
    return _trend([lag_by_period(month_mean, k + ahead - 1) for k in lags], base).alias("delta_cnt_month_lag")


def past_only_item_sales_trend_column(horizon: int = HORIZON, lags=TREND_LAGS) -> Column:
    """As the item sales trend, but the baseline only sees earlier history periods."""
    month_mean = F.avg(TARGET).over(item_period())
    history = F.when(F.col(PERIOD) < horizon, F.col(TARGET))
    earlier = item_window().rangeBetween(Window.unboundedPreceding, -1)
    base = F.avg(history).over(earlier)
    return _trend([lag_by_period(month_mean, k) for k in lags], base).alias("delta_cnt_month_lag_past")


def pair_sales_trend_column(lags=TREND_LAGS, past_only: bool = False, ahead: int = 1) -> Column:
    """Pair's own lagged count against the pair's mean count of all periods, or of earlier ones."""
    base = F.avg(TARGET).over(_baseline_rows(pair_window(), past_only, ahead))
    return _trend([lag_by_period(TARGET, k + ahead - 1) for k in lags], base).alias("delta2_cnt_month_lag")


def first_seen_columns(ahead: int = 1) -> list[Column]:
    pair_first, item_first = F.min(PERIOD).over(whole_pair()), F.min(PERIOD).over(whole_item())
    if ahead > 1:
        known = [F.min(PERIOD).over(w.rangeBetween(Window.unboundedPreceding, -ahead)) for w in (pair_window(), item_window())]
        pair_first, item_first = (F.coalesce(first, PERIOD) for first in known)
    return [
        (F.col(PERIOD) - pair_first).cast("int").alias("item_shop_first_sale"),
        (F.col(PERIOD) - item_first).cast("int").alias("item_first_sale"),
    ]


def periods_since_last_sale_column(ahead: int = 1) -> Column:
    """-1 up to the pair's first non-zero row; then the gap to the previous row."""
    sale = F.min(F.when(F.col(TARGET) != 0, F.col(PERIOD)))
    first_sale, previous = sale.over(whole_pair()), F.lag(PERIOD, 1).over(pair_window())
    if ahead > 1:
        known = pair_window().rangeBetween(Window.unboundedPreceding, -ahead)
        first_sale, previous = sale.over(known), F.max(PERIOD).over(known)
    gap = F.col(PERIOD) - previous
    return (
        F.when(first_sale.isNotNull() & (F.col(PERIOD) > first_sale), gap)
        .otherwise(F.lit(-1))
        .cast("int")
        .alias("item_shop_last_sale")
    )


def periods_since_last_nonzero_column() -> Column:
    """Gap to the pair's latest earlier period with a non-zero count, else -1."""
    earlier = pair_window().rangeBetween(Window.unboundedPreceding, -1)
    last_nz = F.max(F.when(F.col(TARGET) != 0, F.col(PERIOD))).over(earlier)
    return F.coalesce(F.col(PERIOD) - last_nz, F.lit(-1)).cast("int").alias("item_shop_last_nonzero")


def calendar_columns() -> list[Column]:
    month = month_of_period(F.col(PERIOD))
    return [month.cast("int").alias("month"), days_in_month(month).cast("int").alias("days")]


# ---- dormancy -------------------------------------------------------

def item_recent_activity(totals: DataFrame, first: int, last: int) -> DataFrame:
    """Per item: whether any period in [first, last] has a non-zero net sum.

    Also returns the latest period with a non-zero net sum.  Net sums are
    per (item, period) over all shops, unclipped.
    """
    per_period = totals.groupBy(ITEM, PERIOD).agg(F.sum("cnt_raw").alias("net"))
    return per_period.groupBy(ITEM).agg(
        F.max(F.when((F.col("net") != 0) & F.col(PERIOD).between(first, last), F.lit(1))).alias("_recent"),
        F.max(F.when(F.col("net") != 0, F.col(PERIOD))).alias("last_nonzero_period"),
    ).select(
        ITEM,
        F.col("_recent").isNull().alias("dormant"),
        F.col("last_nonzero_period").cast("int").alias("last_nonzero_period"),
    )
