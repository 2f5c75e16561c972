"""Quality filter by hierarchical empirical Bayes.

A classifier weighs what a document's words look like. How many good documents
a site and a section of it have is estimated too: the sites' own shares give a
prior for all of them, each site's share is drawn towards it, and each
section's share towards its site's, the more so the fewer documents it has. A
document's evidence and the share of its section give its posterior.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored, strings

#: Labelled documents that the classifier is fitted on, on average.
TRAINING_ROWS = 20_000
#: Documents a sign must be in to count, and how telling it must be, as log odds.
LEAST_DOCUMENTS, LEAST_ODDS = 3, 3.0
#: Signs a model holds at most.
SIGNS = 50_000
#: Beyond these log odds one document can't say more.
MOST_ODDS = 12.0
#: The posterior from which a document is kept.
KEPT = 0.5
#: What a sign that is a whole word begins with.
WORD = "="


def signs(text: str) -> set[str]:
    """What the classifier sees of a whole text: its words, how they begin and
    end, and what share of them repeats the word before."""
    words = text.lower().split()
    distinct = set(words)
    found = {f"^{w[:5]}" for w in distinct} | {f"${w[-3:]}" for w in distinct} | {WORD + w for w in distinct}
    if len(words) > 1:
        repeats = sum(a == b for a, b in zip(words, words[1:], strict=False)) / (len(words) - 1)
        if repeats:
            found.add(f"repeats 1/{2 ** math.floor(-math.log2(repeats))}")
    return found


@dataclass(frozen=True)
class Classifier:
    """Log odds of a document being good: ``base``, those of all documents, plus
    ``plain``, what a text without any sign adds, plus those of its signs."""

    weights: dict[str, float]
    base: float = 0.0
    plain: float = 0.0

    def evidence(self, text: str) -> float:
        """How much more likely the text is if it is good, as a logarithm."""
        return self.plain + sum(self.weights[s] for s in signs(text) & self.weights.keys())


def _sign_counts(labelled: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: tuple[Counter, Counter] = (Counter(), Counter())
            for good, text in zip(batch.column("good").to_pylist(), strings(batch.column("text")), strict=True):
                found[good].update(signs(text))
            both = sorted(found[0].keys() | found[1].keys())
            yield pa.record_batch({
                "sign": pa.array(both, pa.string()),
                "bad": pa.array([found[0][s] for s in both], pa.int64()), "good": pa.array([found[1][s] for s in both], pa.int64()),
            })

    counts = labelled.mapInArrow(count, "sign string, bad bigint, good bigint")
    return counts.groupBy("sign").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))


def _calibrated(evidence: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset of a logistic regression on the columns of evidence,
    with a weak pull of the slopes towards 1."""
    size = evidence.shape[1]
    x = np.column_stack([evidence, np.ones(len(evidence))])
    aim, pull = np.append(np.ones(size), 0.0), np.append(np.ones(size), 0.01)
    found = np.append(np.ones(size), math.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        gradient = x.T @ (good - chance) - pull * (found - aim)
        curvature = x.T * (chance * (1 - chance)) @ x + np.diag(pull)
        step = np.linalg.solve(curvature, gradient)
        found = found + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return np.maximum(found[:-1], 0.05), float(found[-1])


def _telling(counts: DataFrame, bad: int, good: int) -> dict[str, float]:
    """The log odds of the signs that tell good from bad, from ``counts`` over
    so many bad and good documents."""
    bad, good = bad + 1, good + 1
    odds = F.log((F.col("good") + 0.3) / good) - F.log((F.col("bad") + 0.3) / bad)
    counts = counts.filter(F.col("bad") + F.col("good") >= LEAST_DOCUMENTS)
    share_bad = bad / (bad + good)

    def surprise(n: str, share: float) -> Column:
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("bad") + F.col("good")) * share))).otherwise(0.0)

    # So sure that among all signs about one passes by chance.
    sure = surprise("bad", share_bad) + surprise("good", 1 - share_bad) >= math.log(max(2, counts.count()))
    telling = counts.withColumn("odds", odds).filter((F.abs("odds") >= LEAST_ODDS) & sure)
    telling = telling.orderBy(F.desc(F.abs("odds")), "sign").limit(SIGNS)
    return {r["sign"]: r["odds"] for r in telling.select("sign", "odds").collect()}


def _parted(weights: dict[str, float]) -> tuple[dict[str, float], dict[str, float]]:
    """The weights of other signs and those of whole words."""
    words = {s: w for s, w in weights.items() if s.startswith(WORD)}
    return {s: w for s, w in weights.items() if s not in words}, words


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Fit on about ``rows`` documents that have a label.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``good`` (boolean); labels that are null or for unknown documents are
    passed over. The sample is chosen by a hash of ``doc_id``. All of it gives
    the signs and their odds. For the calibration each half is weighed by the
    signs of the other, as a text's own label makes its signs look surer; whole
    words, of which more are telling by chance, are calibrated on their own.
    Without labels every document is as good as any other.
    """
    known = labels.filter("doc_id is not null and good is not null").select("doc_id", F.col("good").cast("int").alias("good"))
    share = min(1.0, rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # Bounded by ``rows``, so small enough to send to every task.
    known = F.broadcast(known.filter(place < share).withColumn("half", F.crc32(F.col("doc_id").cast("string")) % 2))
    sample = stored(docs.select("doc_id", "text").join(known, "doc_id"), "labelled-documents")
    halves = [sample.filter(F.col("half") == half) for half in (0, 1)]
    sizes = {(r["half"], r["good"]): r["count"] for r in sample.groupBy("half", "good").count().collect()}
    sizes = [[sizes.get((half, good), 0) for good in (0, 1)] for half in (0, 1)]
    counts = [stored(_sign_counts(half), "signs") for half in halves]
    seen = []
    for half, other in ((0, 1), (1, 0)):
        parts, words = _parted(_telling(counts[other], *sizes[other]))
        columns = [evidence(halves[half], Classifier(w)).alias(n) for n, w in (("parts", parts), ("words", words))]
        seen.append(halves[half].select("good", *columns).toPandas().to_numpy(float))
    seen = np.concatenate(seen)
    slopes, offset = _calibrated(seen[:, 1:], seen[:, 0])
    bad, good = (sizes[0][k] + sizes[1][k] for k in (0, 1))
    both = counts[0].unionByName(counts[1]).groupBy("sign").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    found = _parted(_telling(stored(both, "signs"), bad, good))
    base = math.log((good + 1) / (bad + 1))
    return Classifier({s: w * float(k) for part, k in zip(found, slopes, strict=True) for s, w in part.items()}, base, offset - base)


def evidence(docs: DataFrame, model: Classifier, text: str = "text") -> Column:
    """The raw evidence of each text as a column of ``docs``, within bounds."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [shared.value.evidence(t) for t in strings(column)]
            yield pa.array(np.clip(np.array(found, float), -MOST_ODDS * 4, MOST_ODDS * 4))

    return weigh(docs[text])


def _shrunk(level: DataFrame, parent: Column, strength: float) -> DataFrame:
    """``share``: the level's own share of good documents, drawn towards ``parent``."""
    return level.withColumn("share", (F.col("good") + strength * parent) / (F.col("size") + strength))


def _strength(shares: DataFrame) -> tuple[float, float]:
    """Mean share over all documents, and the number of documents that the
    prior is worth, by the method of moments over the groups in ``shares``."""
    row = shares.agg(F.sum("good"), F.sum("size"), F.count("*"), F.sum(F.col("good") * F.col("good") / F.col("size")), F.sum(F.col("size") * F.col("size"))).first()
    good, size, groups, squares, size_squares = (float(x or 0) for x in row)
    if not size:
        return 0.5, 1.0
    mean = good / size
    within = mean * (1 - mean)
    if groups < 2 or within == 0:
        return mean, size / max(groups, 1)
    # Spread of the groups' shares beyond what their sizes alone would give.
    spread = (squares - size * mean * mean - (groups - 1) * within) / (size - size_squares / size)
    return mean, min(size, max(1.0, within / max(spread, 1e-9) - 1))


def site_shares(scored: DataFrame) -> DataFrame:
    """The shrunk share of good documents per ``site`` and ``section``.

    ``scored`` has ``site``, ``section`` and ``chance`` for every document.
    Sections and then sites are summed in turn, so a large site is no more than
    a few rows. Null sites and sections are groups like others.
    """
    sections = stored(scored.groupBy("site", "section").agg(F.sum("chance").alias("good"), F.count("*").alias("size")), "section-shares")
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("size").alias("size"))
    mean, strength = _strength(sites)
    sites = _shrunk(sites, F.lit(mean), strength).select(F.col("site").alias("of"), F.col("share").alias("site_share"))
    _, section_strength = _strength(sections)
    found = sections.join(sites, F.col("site").eqNullSafe(F.col("of")))
    found = _shrunk(found, F.col("site_share"), section_strength)
    return found.select("site", "section", "site_share", F.col("share").alias("section_share"))


def _log_odds(share: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.log(bounded / (1 - bounded))


def quality(
    docs: DataFrame, model: Classifier, site: Column, section: Column, text: str = "text", columns: list[str] | None = None,
) -> DataFrame:
    """``columns`` of ``docs``, by default all, with the struct column ``quality``: ``evidence`` (calibrated log
    odds the text adds), ``site_share``, ``section_share`` and ``posterior``, the
    chance that the document is good. An existing column of that name is
    replaced. A null or empty text adds no evidence, so its section decides.
    The columns are written once with the evidence, as texts are slow to weigh.
    """
    own = F.greatest(F.lit(-MOST_ODDS), F.least(F.lit(MOST_ODDS), evidence(docs, model, text)))
    own = F.when(F.length(text) > 0, own).otherwise(0.0)
    columns = [c for c in columns or docs.columns if c != "quality"]
    group = F.struct(site.alias("site"), section.alias("section"))
    found = stored(docs.select(*columns, group.alias("__of"), own.alias("__own")), "weighed-documents")
    chance = 1 / (1 + F.exp(-(F.col("__own") + model.base)))
    shares = stored(site_shares(found.select("__of.site", "__of.section", chance.alias("chance"))), "site-shares")
    shares = shares.select(F.struct("site", "section").alias("__group"), F.struct("site_share", "section_share").alias("__shares"))
    found = found.join(shares, F.col("__of").eqNullSafe(F.col("__group")))
    posterior = 1 / (1 + F.exp(-(F.col("__own") + _log_odds(F.col("__shares.section_share")))))
    parts = F.struct(F.col("__own").alias("evidence"), "__shares.site_share", "__shares.section_share", posterior.alias("posterior"))
    return found.select(*columns, parts.alias("quality"))
