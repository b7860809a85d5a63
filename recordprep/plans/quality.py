"""Identity resolution, sketches, sampling and the duplicate-pair model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.functions.dates import normalize_date
from recordprep.functions.text import route_key, route_of, strip_symbols
from recordprep.operators.cleansing import customer_name
from recordprep.operators.graph import connected_components
from recordprep.operators.pair_model import PARSED, fit_pair_model, pair_features, parsed_line, score_pairs
from recordprep.operators.sampling import bernoulli_sample
from recordprep.plans.common import cleansed, complete, sources
from recordprep.sinks.storage import new_work_dir
from recordprep.sources.lines import RECORD_FIELDS
from recordprep.sources.tables import read_table


def _node(file_id: str = "file_id", line_no: str = "line_no"):
    return F.struct(F.col(file_id).alias("file_id"), F.col(line_no).alias("line_no"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records linked transitively by name and birthday or by reviewer confirmation.

    Records sharing a lower-cased name and a birthday form a group whose
    head is its smallest record; a record without a readable birthday is
    its own head.  Confirmed review pairs link heads, and connected
    components run on that contracted graph only, which is as small as the
    reviews.  Each record's cluster is its head's component, and because a
    head is the smallest record of its group, the component label is the
    smallest record of the whole cluster.  Never all pairs of a group are
    formed, and a hot group is reduced by partial aggregation.
    """
    work = new_work_dir(spark, "components")
    recs = complete(spark, data_dir)
    nodes = _stage(recs.select("file_id", "line_no", F.lower(customer_name()).alias("k"),
                               normalize_date("birthdate").alias("birthday")), f"{work}/nodes")
    keyed = nodes.where(F.col("birthday").isNotNull())
    heads = keyed.groupBy("k", "birthday").agg(F.min(_node()).alias("head"))
    node_head = _stage(
        keyed.join(heads, ["k", "birthday"]).select(_node().alias("node"), "head").unionByName(
            nodes.where(F.col("birthday").isNull()).select(_node().alias("node"), _node().alias("head"))),
        f"{work}/node_head")
    reviews = (read_table(spark, data_dir, "pair_reviews").where(F.col("same_person"))
               .select(_node("file_id_a", "line_no_a").alias("a"), _node("file_id_b", "line_no_b").alias("b")))
    ha = node_head.select(F.col("node").alias("a"), F.col("head").alias("head_a"))
    hb = node_head.select(F.col("node").alias("b"), F.col("head").alias("head_b"))
    links = (reviews.join(ha, "a").join(hb, "b")
             .select(F.col("head_a").alias("a"), F.col("head_b").alias("b"))
             .where(F.col("a") != F.col("b")))
    links = _stage(links, f"{work}/links")
    linked = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    comps = connected_components(linked, links, work).withColumnRenamed("node", "head")
    clusters = node_head.join(comps, "head", "left").select(
        "node", F.coalesce("component", "head").alias("component"))
    return clusters.select(F.col("node.file_id").alias("file_id"), F.col("node.line_no").alias("line_no"),
                           F.col("component.file_id").alias("cluster_file_id"),
                           F.col("component.line_no").alias("cluster_line_no"))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master record per person: the latest record of each identity cluster, if possible one with a birthday.

    Also counts the person's records and spellings and tells the platforms they used.
    """
    src = sources(spark, data_dir)
    clusters = identity_clusters(spark, data_dir).dropDuplicates(["file_id", "line_no"])
    recs = complete(spark, data_dir, keep=["file_id", "line_no", "arrived_at"]).select(
        "file_id", "line_no", "arrived_at", customer_name().alias("customer"),
        normalize_date("birthdate").alias("birthday"), strip_symbols("nationality").alias("nationality"),
        strip_symbols("sex").alias("sex"), route_of(route_key("platform"), src).alias("route"))
    # One row per spelling first: a person with very many records is reduced in many tasks.
    rank = F.struct(F.col("birthday").isNotNull().alias("dated"), "arrived_at", "file_id", "line_no")
    cluster = ["cluster_file_id", "cluster_line_no"]
    spellings = (recs.join(clusters, ["file_id", "line_no"]).groupBy(*cluster, "customer")
                 .agg(F.max(F.struct(rank.alias("rank"), "birthday", "nationality", "sex")).alias("m"),
                      F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("first_arrived_at"),
                      *[F.bool_or(F.col("route") == F.lit(r)).alias(f"on_{r}") for r in ("facebook", "pinterest")]))
    return (spellings.groupBy(*cluster)
            .agg(F.max(F.struct("m.rank", "customer", "m.birthday", "m.nationality", "m.sex")).alias("m"),
                 F.sum("n").alias("n_records"), F.count(F.lit(1)).alias("n_spellings"),
                 F.min("first_arrived_at").alias("first_arrived_at"),
                 *[F.bool_or(f"on_{r}").alias(f"on_{r}") for r in ("facebook", "pinterest")])
            .select(*cluster, "m.customer", "m.birthday", "m.nationality", "m.sex", "n_records", "n_spellings",
                    "first_arrived_at", "on_facebook", "on_pinterest"))


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (customer, birthday) per route."""
    return (cleansed(spark, data_dir).groupBy("route")
            .agg(F.approx_count_distinct(F.struct("customer", "birthday"), rsd).cast("double")
                 .alias("approx_customers")))


def approx_birthdate_quantiles(spark: SparkSession, data_dir: str,
                               quantiles: tuple[float, ...] = (0.25, 0.5, 0.75),
                               accuracy: int = 10_000) -> DataFrame:
    """Quartiles of birth year per route; rank error at most 1/accuracy of the rows."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_route = (cleansed(spark, data_dir).where(F.col("birthday").isNotNull())
                 .groupBy("route").agg(F.percentile_approx(F.year("birthday"), qs, accuracy).alias("v")))
    return per_route.select("route", F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("y"))).alias("z")) \
        .select("route", F.col("z.q").alias("q"), F.col("z.y").cast("double").alias("birth_year"))


def approx_top_lastnames(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Last names held by at least ``support`` of the complete records.

    Counts are aggregated map-side before the shuffle, so each task sends
    one partial count per distinct name; the threshold comes from a scalar
    subquery over the same records.
    """
    names = complete(spark, data_dir).select(strip_symbols("lastname").alias("lastname"))
    total = names.agg(F.count(F.lit(1))).scalar()
    counts = names.groupBy("lastname").agg(F.count(F.lit(1)).cast("double").alias("approx_count"))
    return counts.where(F.col("approx_count") >= total * F.lit(support))


def sample_for_review(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the complete records, the same for the same seed."""
    recs = complete(spark, data_dir)
    return bernoulli_sample(recs, fraction, seed, ["file_id", "line_no"]).select(
        "file_id", "line_no", *RECORD_FIELDS)


def _reviewed_pairs(spark: SparkSession, data_dir: str, work_name: str) -> DataFrame:
    """Every review with the texts and parsed fields of its two lines.

    Reviews of a missing line are left out.  The line table is shuffled
    once, to keep only reviewed lines; those are parsed and written once,
    and both sides of every pair are then looked up in that much smaller
    set.
    """
    reviews = read_table(spark, data_dir, "pair_reviews")
    wanted = (reviews.select(F.col("file_id_a").alias("file_id"), F.col("line_no_a").alias("line_no"))
              .unionByName(reviews.select(F.col("file_id_b").alias("file_id"), F.col("line_no_b").alias("line_no")))
              .distinct())
    lines = _stage(read_table(spark, data_dir, "reg_lines").select("file_id", "line_no", "line")
                   .join(wanted, ["file_id", "line_no"], "left_semi")
                   .select("file_id", "line_no", "line", *parsed_line(F.col("line"))),
                   new_work_dir(spark, work_name))

    def side(s: str) -> DataFrame:
        return lines.select(F.col("file_id").alias(f"file_id_{s}"), F.col("line_no").alias(f"line_no_{s}"),
                            F.col("line").alias(f"line_{s}"), *[F.col(c).alias(f"{s}_{c}") for c in PARSED])

    la, lb = side("a"), side("b")
    return reviews.join(la, ["file_id_a", "line_no_a"]).join(lb, ["file_id_b", "line_no_b"])


def duplicate_pair_model(spark: SparkSession, data_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Train on reviews whose id is not a multiple of ``holdout_mod``, predict the rest."""
    pairs = (_reviewed_pairs(spark, data_dir, "pair-lines")
             .select("review_id", "same_person", F.col("same_person").cast("double").alias("label"),
                     "line_a", "line_b", *[f"{s}_{c}" for s in "ab" for c in PARSED]))
    feats = pair_features(pairs)
    held = F.pmod(F.col("review_id"), F.lit(holdout_mod)) == 0
    assembler, model = fit_pair_model(feats.where(~held))
    scored = score_pairs(assembler, model, feats.where(held))
    return scored.select("review_id", "same_person", "score", (F.col("score") >= 0.5).alias("predicted"))


def suspect_review_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose label contradicts what the two cleansed lines plainly say.

    A pair judged different is suspect when both lines give the same
    lower-cased name and the same readable birthday; a pair judged the same
    is suspect when both birthdays are readable and differ and the first
    names differ too (a missing last name or a day-first date alone is
    common among true matches).  Such rows are the first to re-check
    before the labels train the pair model or link identity clusters.
    """
    pairs = _reviewed_pairs(spark, data_dir, "suspect-lines")
    dated = F.col("a_birthday").isNotNull() & F.col("b_birthday").isNotNull()
    same_name = F.col("a_customer") == F.col("b_customer")
    same_first = F.col("a_first") == F.col("b_first")
    same_day = F.col("a_birthday") == F.col("b_birthday")
    reason = (F.when(~F.col("same_person") & dated & same_name & same_day,
                     F.lit("judged different, same name and birthday"))
              .when(F.col("same_person") & dated & ~same_first & ~same_day,
                    F.lit("judged same, first name and birthday differ")))
    return (pairs.select("review_id", "reviewer", "same_person", reason.alias("reason"), "line_a", "line_b")
            .where(F.col("reason").isNotNull()))
