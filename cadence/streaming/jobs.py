"""Structured Streaming jobs over arriving order lines, browse rows and upload lines.

Sources are folders of Parquet files that land in arrival order (read with the
declared schemas). Every query keeps its progress in a checkpoint folder, so a stop
at any point followed by a restart neither loses nor repeats rows, and none keeps a
watermark, so no row is too late:

* landing: each batch adds the distinct rows that have not landed before;
* first purchases: the batch's earliest date per (month, user) is merged with the stored one;
* daily looks: the days that a batch touches are counted again from all landed rows;
* model table and upload grading: micro-batches land their rows idempotently, then only
  the keys they touch are recomputed from everything landed and replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cohorts import DEFAULT_COHORTS, CohortRange
from ..operators.dataset import TABLE_COLUMNS, training_set
from ..operators.joins import join_dimension, small_enough_to_broadcast
from ..operators.metrics import score_submissions
from ..operators.shop import ShopTables, clean_catalogue, target_catalogue
from ..sources import tables as src
from ..sources.ingest import ACTION_RULES, ORDER_RULES, LandingRules, read_landed, split_rows
from ..sources.submissions import validate_submissions
from ..plans.model_table import model_table, read_model_table, with_bucket
from ..sources.snapshots import SnapshotTable
from .merge import is_merged, merge_rows, path_exists

BUCKETS = 64                     # sub-partitions of keyed tables, so a merge rewrites little
ROWS_PER_TASK = 500_000          # a larger batch is landed by more tasks, not by larger ones


def read_stream(spark: SparkSession, landing_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(src.SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- landing

def land_stream(stream: DataFrame, rules: LandingRules, out_path: str, quarantine_path: str,
                checkpoint_dir: str) -> None:
    """Land a raw stream until it is drained: distinct accepted rows by month, rejects quarantined.

    A row is new unless it has landed in an earlier batch. Repeats share the arrival stamp, so
    only landed rows from the batch's own span of arrivals are compared, however late it comes.
    """
    columns = [*rules.columns, rules.month_col]

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first, last, rows = batch.agg(F.min("ingest_ts"), F.max("ingest_ts"), F.count(F.lit(1))).first()
        known = batch.select(*columns, F.lit(False).alias("_landed"))
        if path_exists(spark, out_path):
            schema = T.StructType([*batch.select(*columns).schema, T.StructField("batch", T.LongType())])
            landed = spark.read.schema(schema).parquet(out_path).where(
                (F.col("batch") < batch_id) & (F.col("ingest_ts").isNull() | F.col("ingest_ts").between(first, last)))
            rows += landed.count()
            known = known.unionByName(landed.select(*columns, F.lit(True).alias("_landed")))
        tasks = math.ceil(rows / ROWS_PER_TASK)
        if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
            known = known.repartition(tasks, *columns)
        new = known.groupBy(*columns).agg(F.max("_landed").alias("_landed")).where(~F.col("_landed")).drop("_landed")
        (new.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(rules.month_col, "batch").parquet(out_path))

    accepted, rejected = split_rows(stream, rules)
    _run(accepted.writeStream.foreachBatch(land).option("checkpointLocation", f"{checkpoint_dir}/accepted"))
    _run(rejected.writeStream.format("parquet")
         .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint_dir}/rejected"))


def land_actions(spark: SparkSession, landing_dir: str, out_path: str, quarantine_path: str, checkpoint_dir: str,
                 max_files: int | None = None) -> DataFrame:
    land_stream(read_stream(spark, landing_dir, "user_action", max_files), ACTION_RULES, out_path, quarantine_path,
                checkpoint_dir)
    return read_landed(spark, out_path, ACTION_RULES)


def land_orders(spark: SparkSession, landing_dir: str, out_path: str, quarantine_path: str, checkpoint_dir: str,
                max_files: int | None = None) -> DataFrame:
    land_stream(read_stream(spark, landing_dir, "user_order", max_files), ORDER_RULES, out_path, quarantine_path,
                checkpoint_dir)
    return read_landed(spark, out_path, ORDER_RULES)


# ---------------------------------------------------------------- first purchase per month

TRUTH_SCHEMA = "month date, user_id bigint, o_date date, day int, bucket int"


def truth_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path, ["month", "bucket"])


def maintain_first_buys(spark: SparkSession, landing_dir: str, sku: DataFrame, truth_path: str, checkpoint_dir: str,
                        max_files: int | None = None) -> DataFrame:
    """Keep (month, user) -> earliest target o_date current in ``truth_path``."""
    catalogue = target_catalogue(sku).select("sku_id")
    lines = read_stream(spark, landing_dir, "user_order", max_files).select("user_id", "sku_id", "o_date")
    target = join_dimension(lines, catalogue, "sku_id", "inner", broadcast_ok=small_enough_to_broadcast(catalogue))
    keyed = target.select("user_id", "o_date", F.trunc("o_date", "MM").alias("month"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = truth_table(spark, truth_path)
        if is_merged(table, checkpoint_dir, batch_id):
            return
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
        firsts = batch.groupBy("month", "user_id").agg(F.min("o_date").alias("o_date")).select("*", bucket).checkpoint(eager=True)
        # A late line may come before or after the stored date.
        stored = table.read(partitions=table.partition_names(firsts), empty=TRUTH_SCHEMA).join(firsts, ["month", "user_id"], "left_semi")
        earliest = (firsts.unionByName(stored.drop("day")).groupBy("month", "user_id", "bucket").agg(F.min("o_date").alias("o_date"))
                    .select("month", "user_id", "o_date", F.dayofmonth("o_date").alias("day"), "bucket"))
        merge_rows(table, earliest.checkpoint(eager=True), ["month", "user_id"], checkpoint_dir, batch_id)

    _run(keyed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir))
    return read_truth(spark, truth_path)


def read_truth(spark: SparkSession, path: str) -> DataFrame:
    """First purchases per month over the batches finished so far."""
    return truth_table(spark, path).read(empty=TRUTH_SCHEMA).drop("bucket")


def read_truth_month(spark: SparkSession, path: str, month: str = "2017-08") -> DataFrame:
    """The target buyers of one month and their first purchase, from the table that ``maintain_first_buys`` keeps."""
    return read_truth(spark, path).where(F.col("month") == F.to_date(F.lit(f"{month}-01"))).select("user_id", "o_date", "day")


# ---------------------------------------------------------------- daily looks

LOOK_SCHEMA = "a_date date, cate int, look_rows bigint, look_times bigint, lookers bigint"


def maintain_daily_looks(spark: SparkSession, landing_dir: str, sku: DataFrame, out_dir: str, checkpoint_dir: str,
                         max_files: int | None = None) -> DataFrame:
    """Per (day, category) look rows, look times and distinct lookers, corrected by late rows.

    Each batch lands its looks by month; the days it touches are then counted again from all
    that has landed, so a row may come any time after its day.
    """
    catalogue = clean_catalogue(sku).select("sku_id", "cate")
    broadcast_ok = small_enough_to_broadcast(catalogue)
    looks_path, daily = f"{out_dir}/looks", SnapshotTable(spark, f"{out_dir}/daily", ["a_date"])
    looks = read_stream(spark, landing_dir, "user_action", max_files).where(F.col("a_type") == 1) \
        .select("user_id", "sku_id", "a_date", "a_num", F.trunc("a_date", "MM").alias("a_month"))

    def count(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("long")).sortWithinPartitions("a_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("a_month", "batch").parquet(looks_path))
        days = batch.select("a_month", "a_date").distinct()
        landed = spark.read.schema("user_id bigint, sku_id bigint, a_date date, a_num bigint, a_month date, batch bigint") \
            .parquet(looks_path).join(F.broadcast(days), ["a_month", "a_date"], "left_semi")  # one row per calendar day
        with_cate = join_dimension(landed.select("user_id", "sku_id", "a_date", "a_num"), catalogue, "sku_id", "left",
                                   broadcast_ok=broadcast_ok)
        counted = with_cate.groupBy("a_date", "cate").agg(
            F.count(F.lit(1)).alias("look_rows"), F.sum("a_num").alias("look_times"), F.countDistinct("user_id").alias("lookers"))
        merge_rows(daily, counted.checkpoint(eager=True), ["a_date", "cate"], checkpoint_dir, batch_id)

    _run(looks.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir))
    return daily.read(empty=LOOK_SCHEMA)


# ---------------------------------------------------------------- model table from streams

def _fact_union(orders: DataFrame, actions: DataFrame) -> DataFrame:
    """Both fact streams in one shape so one query (one writer) maintains the table."""
    o = orders.select(F.lit("order").alias("kind"), "user_id", "sku_id", "o_id", F.col("o_date").alias("d"),
                      "o_area", "o_sku_num", F.lit(None).cast("long").alias("a_num"),
                      F.lit(None).cast("int").alias("a_type"), "ingest_ts")
    a = actions.select(F.lit("action").alias("kind"), "user_id", "sku_id", F.lit(None).cast("long").alias("o_id"),
                       F.col("a_date").alias("d"), F.lit(None).cast("int").alias("o_area"),
                       F.lit(None).cast("long").alias("o_sku_num"), "a_num", "a_type", "ingest_ts")
    return o.unionByName(a)


def _user_bucket():
    return F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int")


def _landed_shop(spark: SparkSession, facts_path: str, sku: DataFrame, users: DataFrame,
                 who: DataFrame | None = None) -> ShopTables:
    schema = ("kind string, user_id bigint, sku_id bigint, o_id bigint, d date, o_area int, o_sku_num bigint, "
              "a_num bigint, a_type int, ingest_ts timestamp, bucket int, batch bigint")
    facts = spark.read.schema(schema).parquet(facts_path)
    if who is not None:
        # Semi-join on the partition column too: untouched user buckets are pruned at planning/run time.
        if small_enough_to_broadcast(who):
            facts = facts.join(F.broadcast(who), ["bucket", "user_id"], "left_semi")
        else:
            facts = join_dimension(facts, who.select("user_id"), "user_id", "inner", broadcast_ok=False)
    orders = facts.where(F.col("kind") == "order").select(
        "user_id", "sku_id", "o_id", F.col("d").alias("o_date"), "o_area", "o_sku_num", "ingest_ts")
    actions = facts.where(F.col("kind") == "action").select(
        "user_id", "sku_id", F.col("d").alias("a_date"), "a_num", "a_type", "ingest_ts")
    return ShopTables(sku=sku, users=users, actions=actions, orders=orders)


def maintain_model_table(spark: SparkSession, order_landing: str, action_landing: str, sku: DataFrame,
                         users: DataFrame, table_path: str, facts_path: str, checkpoint_dir: str,
                         cohorts: CohortRange = DEFAULT_COHORTS, max_files: int | None = None) -> DataFrame:
    """Keep the model table equal to ``training_set`` of all facts landed so far."""
    stream = _fact_union(read_stream(spark, order_landing, "user_order", max_files),
                         read_stream(spark, action_landing, "user_action", max_files))

    table = model_table(spark, table_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if is_merged(table, checkpoint_dir, batch_id):
            return
        # 1. land the batch's rows under its own id: a replay rewrites the same folder.
        (batch.withColumn("bucket", _user_bucket()).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch").parquet(facts_path))
        # 2. (cohort, user) keys whose window or label month the batch touches.
        m = F.year("d") * 12 + F.month("d")
        span = F.sequence(F.greatest(m - 3, F.lit(cohorts.begin)), F.least(m, F.lit(cohorts.end)))
        keys = (batch.where(m.between(cohorts.begin, cohorts.end + 3))
                .select("user_id", F.explode(span).alias("cohort")).distinct().checkpoint(eager=True))
        if keys.isEmpty():
            return
        # 3. recompute those users from everything landed, keep the touched keys.
        who = keys.select("user_id").distinct().withColumn("bucket", _user_bucket())
        narrowed = _landed_shop(spark, facts_path, sku, users, who)
        fresh = with_bucket(training_set(narrowed, cohorts).join(keys, ["cohort", "user_id"], "left_semi").select(*TABLE_COLUMNS))
        fresh = fresh.checkpoint(eager=True)
        gone = with_bucket(keys.join(fresh, ["cohort", "user_id"], "left_anti"))
        merge_rows(table, fresh, ["cohort", "user_id"], checkpoint_dir, batch_id, deleted_keys=gone)

    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir))
    return read_model_table(spark, table_path).where(F.col("cohort").between(cohorts.begin, cohorts.end))


# ---------------------------------------------------------------- grading uploads as they stream

SCORE_SCHEMA = "sub_id bigint, s1 double, s2 double, s double, n_list bigint, n_hit bigint, bucket int"


def grade_upload_stream(spark: SparkSession, landing_dir: str, shop: ShopTables, out_dir: str, checkpoint_dir: str,
                        month: str = "2017-08", max_files: int | None = None) -> DataFrame:
    """Keep each upload's grade (and its rejected lines) current as its lines arrive."""
    lines_path = f"{out_dir}/lines"
    scores, rejects = (SnapshotTable(spark, f"{out_dir}/{name}", ["bucket"]) for name in ("scores", "rejected"))
    stream = read_stream(spark, landing_dir, "submissions", max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(lines_path))
        touched = batch.select("sub_id").distinct().checkpoint(eager=True)
        lines = spark.read.schema("sub_id bigint, line_no bigint, user_id string, pred_date string, batch bigint") \
            .parquet(lines_path).join(touched, "sub_id", "left_semi").drop("batch").dropDuplicates(["sub_id", "line_no"])
        kept, rejected = validate_submissions(lines)
        bucket = F.pmod(F.xxhash64("sub_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
        graded = score_submissions(shop, kept, uploads=touched, month=month).select("*", bucket)
        merge_rows(rejects, rejected.select("*", bucket).checkpoint(eager=True), ["sub_id", "line_no"], checkpoint_dir, batch_id)
        merge_rows(scores, graded.checkpoint(eager=True), ["sub_id"], checkpoint_dir, batch_id)

    _run(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir))
    return scores.read(empty=SCORE_SCHEMA).select("sub_id", "s1", "s2", "s", "n_list", "n_hit")
