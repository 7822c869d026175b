"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three letters, with a mark
at word ends) by rank. A document gets the language whose profile its own most frequent
n-grams are least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: N-grams in a profile; one that a profile lacks counts as so many places out.
PROFILE_SIZE = 400
#: Predicted for texts without letters.
UNDETERMINED = "und"
#: N-grams that a task holds before it adds up equal ones.
HELD = 1 << 20
_BITS = np.uint64(21)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text's letters, lower-cased, and how often each occurs.

    Anything between letters counts as one word end. An n-gram is a number of up to three
    code points. Texts without letters, and None, have none.
    """
    raw = (text or "").lower().encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(raw, "<u4").astype(np.uint64)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint64)
    end = codes == 32
    codes = codes[~(end & np.concatenate([[False], end[:-1]]))]
    two = codes[:-1] << _BITS | codes[1:]
    three = two[:-1] << _BITS | codes[2:]
    return np.unique(np.concatenate([codes[codes != 32], two, three]), return_counts=True)


def _added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts (``lang``, ``gram``, ``n``) of batches of languages and texts.

    Equal n-grams are added up whenever ``HELD`` have come together, so memory doesn't grow
    with the rows of a batch. A language's n-gram may have several counts.
    """
    def counts() -> Iterator[pa.RecordBatch]:
        for name, parts in found.items():
            grams, n = _added_up(parts)
            yield pa.record_batch([pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                                   pa.array(n)], ["lang", "gram", "n"])

    found: dict[str, list] = {}
    held = 0
    for batch in batches:
        for name, value in zip(*batch.columns):
            part = ngrams(value.as_py())
            found.setdefault(name.as_py(), []).append(part)
            held += len(part[0])
            if held > HELD:
                found = {k: [_added_up(parts)] for k, parts in found.items()}
                held = sum(len(grams) for (grams, _), in found.values())
                if held > HELD // 2:
                    yield from counts()
                    found, held = {}, 0
    yield from counts()


def learn_profiles(docs: DataFrame, lang: str = "lang", text: str = "text",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams, most frequent first.

    Counts cover all rows with a language, in full. Tasks add up their own counts before
    the shuffle. What reaches the driver is bounded by languages times ``size``.
    """
    labelled = docs.select(F.col(lang).cast("string"), text).filter(F.col(lang).isNotNull())
    counts = (labelled.mapInArrow(count_ngrams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(by_count)).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def classify(text: str | None, languages: list[str], grams: list[np.ndarray],
             ranks: list[np.ndarray], size: int = PROFILE_SIZE) -> tuple[str, float]:
    """Nearest language and how well it fits: 1 is the same order, 0 nothing in common."""
    own, counts = ngrams(text)
    if not len(own) or not languages:
        return UNDETERMINED, 0.0
    own = own[np.lexsort((own, -counts))[:size]]
    places = np.arange(len(own))
    distances = []
    for known, rank in zip(grams, ranks):
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        distances.append(np.where(known[at] == own, np.minimum(np.abs(rank[at] - places), size), size).sum())
    best = int(np.argmin(distances))
    return languages[best], 1.0 - float(distances[best]) / (size * len(own))


def with_letters(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents whose text has any letter."""
    @F.pandas_udf("boolean")
    def any_letter(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return docs.filter(any_letter(text))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], text: Column | str = "text",
                       size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole text alone.

    Texts that are NULL or have no letter get ``und`` and 0. Equal distances go to the
    language that comes first by name. Columns of those names are replaced.
    """
    languages = sorted(profiles)
    orders = [np.argsort(np.array(profiles[k], np.uint64)) for k in languages]
    grams = [np.array(profiles[k], np.uint64)[o] for k, o in zip(languages, orders)]

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [classify(t, languages, grams, orders, size) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    text = F.col(text) if isinstance(text, str) else text
    rest = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*rest, predict(text).alias("_found")).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")], "_found.lang_pred", "_found.score")
