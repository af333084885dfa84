"""Clean a document table and pack it for training, stage by stage.

Each stage takes ``(spark, docs, folder of tables)`` and returns a DataFrame;
``run`` writes its result as Parquet and reads it again as the next stage's
``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopush.llm import packing, quality, similarity_join, substrings, toxicity
from geopush.llm.queries import table, vocabulary
from geopush.plans.workspace import scratch_dir


def _wrapped(docs: DataFrame, *used: str) -> DataFrame:
    """Columns ``used`` as they are and all others inside ``rest``, where no operator's own columns can replace them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *rest).alias("rest"))


def _unwrapped(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, from rows made of ``_wrapped`` ones."""
    return rows.select(*[F.col(c) if c in used else F.col("rest")[c].alias(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that pass the calibrated quality rules and do not repeat over half of their words.

    Languages with too few labels for cutoffs of their own get those of all languages together.
    Repeated rows are judged alike; null and empty texts pass.
    """
    folder, labels = scratch_dir(spark, "measures"), table(spark, root, "labels")
    # texts are measured once and stay where they are: only the measures meet the labels
    quality.measure_texts(_wrapped(docs, "lang", "text").withColumn("whole_text", F.col("text"))).write.parquet(folder)
    rows = spark.read.parquet(folder)
    measured = rows.select(F.col("rest.doc_id").alias("doc_id"), "lang", *quality.CUTOFFS)
    cutoffs = quality.fill_cutoffs(quality.fit_cutoffs(measured, labels), quality.fit_pooled_cutoffs(measured, labels))
    judged = quality.judge(rows, cutoffs, limits={"repeat_share": 0.5}).where("passes")
    return _unwrapped(judged.select("lang", F.col("whole_text").alias("text"), "rest"), docs, "lang", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the toxicity model scores below one half; repeated rows score alike, null texts like empty ones."""
    model = toxicity.fit_toxicity(toxicity.labelled_sample(docs, table(spark, root, "labels")))
    scored = toxicity.score_toxicity(_wrapped(docs, "text"), model, score="toxic_score")
    return _unwrapped(scored.where("toxic_score < 0.5"), docs, "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group linked by sharing four fifths of their five-word shingles.

    Of equal rows one is kept. Documents without words are linked with nothing.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # only rows whose id occurs again are compared as a whole
    again = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    unequal = docs.join(again, "doc_id", "left_anti").select(*columns).unionByName(docs.join(again, "doc_id", "left_semi").select(*columns).distinct())
    groups = similarity_join.similar_texts(docs)
    return unequal.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages of 35 words and more that occur more than once; a document may end up without text, but stays."""
    cut = substrings.remove_repeated_passages(_wrapped(docs, "text"))
    changed = _unwrapped(cut.select("text", "rest"), docs, "text")
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's tokens in training sequences of 1024."""
    return packing.pack_texts(docs, vocabulary("byte_bpe_50k"))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        folder = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
