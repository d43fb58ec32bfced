"""Quality rules: fixed floors and ceilings, then robust multivariate outliers.

The statistics of each text become a vector of transformed ratios. Per language
and source, the mean and covariance come from the part of the documents whose
covariance has the smallest determinant: starting from medians, each step
measures all documents by the current estimate and estimates anew from the
nearest ones. Documents far from their group by Mahalanobis distance fail.

Everything is worked out by DataFrame expressions; only sums, quantiles and one
small row per group leave the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.plans.measured import join_measured
from innkeep.plans.storage import cut_lineage

BLANKS = r"[\x20\x09-\x0D]+"
FEATURES = ("word_length", "symbols", "dup_lines", "repeats")
#: A spread below this counts as this; so a statistic that is the same in nearly all texts tolerates small changes.
LEAST_SPREAD = (0.08, 0.05, 0.12, 0.15)
#: Half of the documents: what fills less than half of a group cannot enter its own measure.
CORE_PART = 0.5
STEPS = 3
#: Median of the chi-square distribution with as many degrees of freedom as features.
CHI2_MEDIAN = 3.3567


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (bigint) to the rows.

    ``n_repeat_words`` counts the words covered by 3-word windows that occur
    twice or more in the text. A NULL text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    at = lambda values, i: F.get(F.col(values), i)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({
        "_words": F.filter(F.split(text, BLANKS), lambda w: w != ""),
        "_lines": lines,
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint"),
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_grams": F.transform("_words", lambda w, i: F.xxhash64(w, at("_words", i + 1), at("_words", i + 2))),
    })
    out = out.withColumn("_grams", F.slice("_grams", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    # Equal windows stand side by side once sorted; only texts that have any are sorted.
    some = F.size(F.array_distinct("_grams")) < F.size("_grams")
    out = out.withColumn("_sorted", F.when(some, F.sort_array(
        F.transform("_grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(x["h"] == at("_sorted", k)["h"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    out = out.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.transform("_at", lambda i, k: F.least(F.coalesce(at("_at", k + 1) - i, F.lit(3)), F.lit(3)))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("bigint")).drop(
        "_words", "_lines", "_grams", "_sorted", "_at")


def base_failed() -> Column:
    """Under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _features() -> list[Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    vector = (F.log(chars / words), F.sqrt(F.col("n_symbols") / chars), F.sqrt(F.col("n_dup_lines") / words),
              F.sqrt(F.col("n_repeat_words") / words))
    return [x.alias(name) for x, name in zip(vector, FEATURES)]


def _estimates(rows: DataFrame, values: dict[str, Column], prior_rows: int) -> DataFrame:
    """``(lang, source, *values)``: aggregates of each source, drawn towards those of its language, and these towards those of all.

    The pull weighs as much as ``prior_rows`` rows, so a source passes smoothly from its language's estimate to its own.
    """
    levels = cut_lineage(rows.rollup("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[v.alias(c) for c, v in values.items()]))
    pulled = lambda own, other: {c: (F.col("n") * F.col(own + c) + prior_rows * F.col(other + c)) / (F.col("n") + prior_rows) for c in values}
    whole = levels.where("lang IS NULL").select(*[F.col(c).alias("all_" + c) for c in values])
    langs = levels.where("lang IS NOT NULL AND source IS NULL").join(F.broadcast(whole)).select(
        "lang", *[v.alias("lang_" + c) for c, v in pulled("", "all_").items()])
    return cut_lineage(join_measured(levels.where("source IS NOT NULL"), cut_lineage(langs), "lang").select(
        "lang", "source", *[v.alias(c) for c, v in pulled("", "lang_").items()]))


def _factor(core: DataFrame, prior_rows: int) -> DataFrame:
    """Per source the mean and the Cholesky factor of the covariance of ``core``."""
    p = range(len(FEATURES))
    moments = {f"m{i}": F.avg(FEATURES[i]) for i in p} | {
        f"c{i}{j}": F.avg(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i in p for j in range(i + 1)}
    out = _estimates(core, moments, prior_rows)
    for i in p:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            if i == j:
                value = F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[i] ** 2)
            else:
                value = rest / F.col(f"l{j}{j}")
            out = out.withColumn(f"l{i}{j}", value)
    return out.select("lang", "source", *[f"m{i}" for i in p], *[f"l{i}{j}" for i in p for j in range(i + 1)])


def _distances(rows: DataFrame, factor: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance ``d2``."""
    out = join_measured(rows, factor, ["lang", "source"])
    for i, name in enumerate(FEATURES):
        known = sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z{i}", (F.col(name) - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    return out.select(*rows.columns, sum((F.col(f"z{i}") ** 2 for i in range(len(FEATURES))), F.lit(0.0)).alias("d2"))


def _nearest(measured: DataFrame) -> DataFrame:
    edge = measured.groupBy("lang", "source").agg(F.percentile_approx("d2", CORE_PART, 1000).alias("edge"))
    return join_measured(measured, cut_lineage(edge), ["lang", "source"]).where("d2 <= edge").drop("edge", "d2")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", prior_rows: int = 200, limit: float = 30.0) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, d2, kept)`` per row.

    Documents that fail the base rules, NULL and empty texts among them, take no
    part in the estimates and are not kept. The others are kept unless their
    squared distance ``d2``, scaled so that a group's median is that of a normal
    distribution where it lies above it, passes ``limit``. A NULL language or
    source is a group of its own. The estimate of a source of ``prior_rows`` rows
    comes half from its own rows and half from its language.
    """
    stats = text_statistics(docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source")), "text").drop("text")
    stats = cut_lineage(stats.withColumn("base_failed", base_failed()))
    judged = stats.where("NOT base_failed")
    named = [F.to_json(F.struct(c), {"ignoreNullFields": "false"}).alias(c) for c in ("lang", "source")]
    rows = cut_lineage(judged.select(*[c for c in judged.columns if c not in ("lang", "source")], *named, *_features()))

    p = range(len(FEATURES))
    middle = _estimates(rows, {f"m{i}": F.percentile_approx(x, 0.5, 1000) for i, x in enumerate(FEATURES)}, prior_rows)
    spread = _estimates(join_measured(rows, middle, ["lang", "source"]), {
        f"s{i}": F.percentile_approx(F.abs(F.col(x) - F.col(f"m{i}")), 0.5, 1000) for i, x in enumerate(FEATURES)}, prior_rows)
    factor = middle.join(spread, ["lang", "source"]).select(
        "lang", "source", *[f"m{i}" for i in p], *[F.greatest(1.4826 * F.col(f"s{i}"), F.lit(LEAST_SPREAD[i])).alias(f"l{i}{i}") for i in p],
        *[F.lit(0.0).alias(f"l{i}{j}") for i in p for j in range(i)])
    for _ in range(STEPS):
        factor = cut_lineage(_factor(_nearest(_distances(rows, cut_lineage(factor))), prior_rows))
    measured = _distances(rows, factor)
    scale = _estimates(measured, {"scale": F.greatest(F.percentile_approx("d2", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0))}, prior_rows)
    measured = join_measured(measured, scale, ["lang", "source"]).withColumn("d2", F.col("d2") / F.col("scale"))
    failed = stats.where("base_failed").withColumn("d2", F.lit(None).cast("double"))
    return measured.select(*failed.columns).union(failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "d2",
        (~F.col("base_failed") & F.coalesce(F.col("d2") <= limit, F.lit(False))).alias("kept"))


def keep_good(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", **rules) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``judge_quality`` keeps."""
    mark = F.xxhash64(text_col, F.lit(0), lang_col, F.lit(1), source_col)
    judged = judge_quality(docs.select(mark.alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                                       F.col(source_col).alias("source")), **rules)
    failed = cut_lineage(judged.where("NOT kept").select(F.col("doc_id").alias("_mark")).distinct())
    marked = docs.select(F.struct("*").alias("row"), mark.alias("_mark"))
    return join_measured(marked, failed, "_mark", "left_anti").select("row.*")
