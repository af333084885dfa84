"""Quality rules whose cutoffs come with a guarantee, in DataFrame functions only.

Each rule rejects texts whose measure exceeds a cutoff. Labelled texts decide
the cutoffs: for every language, the strictest cutoff is taken for which an
exact binomial test shows that the rule rejects at most a stated share of good
texts. The shares of the rules add up to the limit for the language, and the
error probability is divided by the number of tests made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Cutoffs tried for each rule; a rule's measure is a share or a mean, never below zero.
CUTOFFS = {
    "symbol_share": [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5],
    "duplicate_line_share": [0.1, 0.2, 0.3, 0.4, 0.5, 0.7],
    "repeat_share": [0.1, 0.15, 0.2, 0.3, 0.4, 0.5],
    "mean_word_length": [8.0, 9.0, 10.0, 12.0, 15.0, 20.0],
}
#: Terms of a binomial tail that are added one by one; the rest is bounded from above.
TAIL_TERMS = 500


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, plus ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and the rules' measures.

    Words are split at ASCII white space. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in
    three-word windows that occur at least twice in the text. A null or empty
    text measures zero throughout. Columns named like a measure are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *CUTOFFS]
    kept = [c for c in docs.columns if c != text and c not in made]
    row = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("row")
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    table = (
        docs.select(row, F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
        .select("row", "text", F.array_remove(F.split("text", WORD_BREAK), "").alias("words"), lines.alias("lines"))
        .select(
            "row", "words", F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").alias("n_lines"),
        )
        .withColumn("windows", F.when(F.col("n_words") >= 3, F.transform(
            F.slice("words", 1, F.col("n_words").cast("int") - 2),
            lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at")))))
        .drop("words")
        .withColumn("distinct", F.size(F.array_distinct(F.col("windows.hash"))))
        .withColumn("sorted", F.when(F.col("distinct") < F.size("windows"), F.sort_array("windows")))
        .drop("windows", "distinct")
        .withColumn("again", F.sort_array(F.filter("sorted", lambda x, i: (
            x["hash"].eqNullSafe(F.get("sorted", i - 1)["hash"]) | x["hash"].eqNullSafe(F.get("sorted", i + 1)["hash"])))["at"]))
        .drop("sorted")
        # each repeated window adds the words that the one before it does not hold
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            "again", F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("at")),
            lambda so_far, at: F.struct((so_far["words"] + F.least(F.lit(3), at - so_far["at"])).alias("words"), at.alias("at")),
            lambda so_far: so_far["words"]), F.lit(0).cast("long")))
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return table.select(
        *[F.col(f"row.`{c}`") for c in kept], "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"), share("word_chars", "n_words").alias("mean_word_length"),
    )


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series from 10 on and by the product below."""
    big = F.greatest(n, F.lit(10)).cast("double") + 1
    series = (big - 0.5) * F.log(big) - big + 0.9189385332046727 + 1 / (12 * big) - 1 / (360 * big**3) + 1 / (1260 * big**5)
    small = F.log(F.factorial(F.least(n, F.lit(10)).cast("int")).cast("double"))
    return F.when(n > 10, series).otherwise(small)


def binomial_tail(successes: Column, trials: Column, share: float) -> Column:
    """Probability of at most ``successes`` in ``trials`` at rate ``share``, never understated."""
    k, n = successes.cast("double"), trials.cast("double")
    top = F.exp(log_factorial(trials) - log_factorial(successes) - log_factorial(trials - successes) + k * F.log(F.lit(share)) + (n - k) * F.log1p(F.lit(-share)))
    step = lambda j: j * (1 - share) / ((n - j + 1) * share)
    start = F.struct(top.alias("term"), top.alias("sum"))
    down = F.aggregate(
        F.sequence(F.lit(0), F.lit(TAIL_TERMS - 1)), start,
        lambda a, i: F.struct((a["term"] * F.greatest(step(k - i), F.lit(0.0))).alias("term"), (a["sum"] + a["term"] * F.greatest(step(k - i), F.lit(0.0))).alias("sum")))
    ratio = F.greatest(step(k - TAIL_TERMS), F.lit(0.0))
    # terms fall at least as fast as the first ratio says, below the mean
    return F.when(k >= n * share, F.lit(1.0)).otherwise(F.least(F.lit(1.0), down["sum"] + down["term"] * ratio / (1 - F.least(ratio, F.lit(0.999999)))))


def count_rejections(measured: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """``stratum, n, rule, cutoff, rejected``: how many of a stratum's ``n`` good texts each cutoff would reject."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    counts = (
        measured.join(good, "doc_id").groupBy(F.coalesce(F.col(stratum), F.lit("")).alias("stratum"))
        .agg(F.count("*").alias("n"), *[
            F.sum((F.col(rule) > cutoff).cast("long")).alias(f"{rule}:{i}") for rule, cutoffs in CUTOFFS.items() for i, cutoff in enumerate(cutoffs)])
    )
    return counts.select("stratum", "n", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(float(cutoff)).alias("cutoff"), F.col(f"{rule}:{i}").alias("rejected"))
        for rule, cutoffs in CUTOFFS.items() for i, cutoff in enumerate(cutoffs)])).alias("test")).select("stratum", "n", "test.*")


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """``stratum`` and a cutoff for each rule: null where no cutoff can be shown to be safe.

    ``measured`` has ``doc_id``, the stratum and the measures; ``labels`` has
    ``doc_id, quality`` (1 for good texts). With probability ``1 - error``, in
    every stratum at once, all rules together reject at most the share
    ``false_rejection`` of good texts.
    """
    tests = count_rejections(measured, labels, stratum)
    made = F.count("*").over(Window.partitionBy())
    passed = tests.withColumn("tests", made).where(
        binomial_tail(F.col("rejected"), F.col("n"), false_rejection / len(CUTOFFS)) <= error / F.col("tests"))
    return passed.groupBy("stratum").agg(*[F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"{rule}_cutoff") for rule in CUTOFFS])


def fit_pooled_cutoffs(
    measured: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = 0.02, error: float = 0.05, strata: DataFrame | None = None
) -> DataFrame:
    """Cutoffs as from ``fit_cutoffs`` for every stratum, fitted on all strata together.

    ``strata`` names the strata in its column ``stratum``, where ``measured`` does not hold them all.

    The limit on false rejections holds for the good texts of all strata
    taken together. A stratum does not get a cutoff that its own good texts
    speak against, but the next one that they allow. Word length differs by
    language and script, so only strata with good texts get a cutoff for it.
    """
    share = false_rejection / len(CUTOFFS)
    tests = count_rejections(measured, labels, stratum)
    pooled = count_rejections(measured.withColumn(stratum, F.lit("")), labels, stratum).withColumn("tests", F.count("*").over(Window.partitionBy()))
    safe = pooled.where(binomial_tail(F.col("rejected"), F.col("n"), share) <= error / F.col("tests")).select("rule", "cutoff")
    strata = (measured if strata is None else strata).select(F.coalesce(F.col(stratum), F.lit("")).alias("stratum")).distinct()
    allowed = (
        strata.crossJoin(F.broadcast(safe)).join(F.broadcast(tests), ["stratum", "rule", "cutoff"], "left").fillna(0, ["n", "rejected"])
        # the chance of so many rejections, or more, if the rule kept to its share
        .where(binomial_tail(F.col("n") - F.col("rejected"), F.col("n"), 1 - share) > error)
        .where((F.col("n") > 0) | (F.col("rule") != "mean_word_length"))
    )
    return allowed.groupBy("stratum").agg(*[F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"{rule}_cutoff") for rule in CUTOFFS])


def fill_cutoffs(cutoffs: DataFrame, others: DataFrame) -> DataFrame:
    """``cutoffs``, with those of ``others`` where a stratum or a single cutoff is missing."""
    names = [f"{rule}_cutoff" for rule in CUTOFFS]
    return cutoffs.alias("own").join(others.alias("other"), "stratum", "full").select(
        "stratum", *[F.coalesce(F.col(f"own.{c}"), F.col(f"other.{c}")).alias(c) for c in names])


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang", limits: dict[str, float] | None = None) -> DataFrame:
    """``measured`` plus ``passes``: no measure exceeds the cutoff of the row's stratum, or without one its limit in ``limits``."""
    key = F.coalesce(measured[stratum], F.lit(""))
    limit = lambda rule: F.coalesce(f"{rule}_cutoff", F.lit(limits[rule])) if limits and rule in limits else F.col(f"{rule}_cutoff")
    fails = [F.coalesce(F.col(rule) > limit(rule), F.lit(False)) for rule in CUTOFFS]
    failed = fails[0]
    for one in fails[1:]:
        failed = failed | one
    # one row for each language at most
    return measured.join(F.broadcast(cutoffs), key == cutoffs["stratum"], "left").select(*[measured[c] for c in measured.columns], (~failed).alias("passes"))
