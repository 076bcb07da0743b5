"""Language identification by cross-parsing entropy.

For every language a suffix automaton of labelled text is kept. A new text is
parsed against it into the longest phrases that occur in the labelled text; the
language that needs the fewest phrases per letter wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.texts import byte_slices, lanes, tidy

_LANE = 256


def symbols(text: str) -> np.ndarray:
    """Lower-case letters as code points, every run of other characters as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    kinds = np.unique(points)
    letter = np.fromiter((chr(p).isalpha() for p in kinds.tolist()), bool, len(kinds))
    points = np.where(letter[np.searchsorted(kinds, points)], points, 32) if len(points) else points
    keep = points != 32
    keep[1:] |= points[:-1] != 32
    return points[keep]


class SuffixAutomaton:
    """All substrings of a training text, as one table of steps by state and symbol."""

    def __init__(self, text: np.ndarray):
        self.alphabet, codes = np.unique(text, return_inverse=True)
        size = len(self.alphabet) + 1  # the last symbol stands for all that the text lacks
        steps: list[dict[int, int]] = [{}]
        link, longest = [-1], [0]
        last = 0
        for c in codes.tolist():
            new = len(steps)
            steps.append({})
            link.append(0)
            longest.append(longest[last] + 1)
            p = last
            while p >= 0 and c not in steps[p]:
                steps[p][c] = new
                p = link[p]
            if p >= 0:
                q = steps[p][c]
                if longest[q] == longest[p] + 1:
                    link[new] = q
                else:
                    copy = len(steps)
                    steps.append(dict(steps[q]))
                    link.append(link[q])
                    longest.append(longest[p] + 1)
                    while p >= 0 and steps[p].get(c) == q:
                        steps[p][c] = copy
                        p = link[p]
                    link[q] = link[new] = copy
            last = new
        table = np.full((len(steps), size), -1, np.int32)
        for state, row in enumerate(steps):
            table[state, list(row)] = list(row.values())
        self.step = np.where(table >= 0, table * size, -1).ravel()
        self.begin = np.maximum(self.step[:size], 0)

    def phrases(self, points: np.ndarray) -> np.ndarray:
        """Phrases that each lane (column) of code points, padded with 0, is parsed into."""
        place = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        code = np.where(self.alphabet[place] == points, place, len(self.alphabet)).astype(np.int32)
        state = np.zeros(points.shape[1], np.int32)
        count = np.ones(points.shape[1], np.int32)
        for i in range(len(points)):
            following = self.step[state + code[i]]
            ended = (following < 0) & (points[i] != 0)
            count += ended
            state = np.where(following < 0, self.begin[code[i]], following)
        return count


@lru_cache(maxsize=2)
def _automata(samples: tuple[tuple[str, str], ...]) -> list[tuple[str, SuffixAutomaton]]:
    """Built once per worker process from the samples shipped with the job."""
    return [(language, SuffixAutomaton(symbols(text))) for language, text in samples]


def labelled_samples(docs: DataFrame, chars: int = 60_000, text: str = "text", lang: str = "lang") -> tuple[tuple[str, str], ...]:
    """Up to ``chars`` characters of labelled text per language, spread over its documents.

    This is the whole training material, and the only text that reaches the
    driver: about ``2 * chars`` per language, whatever the size of the corpus.
    Rows with a null label or text, or no letter, teach nothing.
    """
    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    totals = {r["lang"]: r["chars"] for r in rows.groupBy("lang").agg(F.sum(F.length("text")).alias("chars")).collect()}
    if not totals:
        return ()
    chance = F.coalesce(*[F.when(F.col("lang") == name, F.lit(min(1.0, 2 * chars / total))) for name, total in totals.items()])
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    # Long documents are taken in windows, so that one of them cannot make up a sample alone.
    windows = F.transform(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / 2000).cast("int")), lambda i: F.substring("text", i * 2000 + 1, F.lit(2000)))
    windows = rows.select("lang", F.explode(windows).alias("text")).filter(spread < chance).distinct().collect()
    samples = []
    for name in sorted(totals):
        mine = sorted((w["text"] for w in windows if w["lang"] == name), key=lambda t: (hash_of(t), t))
        samples.append((name, " ".join(mine)[:chars]))
    return tuple((name, t) for name, t in samples if any(map(str.isalpha, t)))


def hash_of(text: str) -> int:
    """A fixed order of texts that has nothing to do with their content."""
    import xxhash

    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...], id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for the whole text of every row.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or where there are no samples. ``score`` is the share of phrases
    that the winner saves against the next language (1 if there is no other);
    equal counts go to the language first in order. Texts are parsed in lanes
    of 256 characters, all of which count.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = _automata(samples)
        names = np.array([name for name, _ in automata] + ["und"], object)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                parts = [symbols(t or "") for t in part.column("text").to_pylist()]
                lengths = np.fromiter(map(len, parts), np.int64, len(parts))
                lettered = np.fromiter((len(p) > 1 or (len(p) == 1 and p[0] != 32) for p in parts), bool, len(parts))
                best, score = np.full(len(parts), len(automata)), np.zeros(len(parts))
                if lettered.any() and automata:
                    points, first = lanes(np.concatenate(parts), lengths, _LANE, 0)
                    totals = np.concatenate([np.zeros((len(automata), 1)), np.cumsum([a.phrases(points) for _, a in automata], axis=1)], axis=1)
                    phrases = totals[:, first[1:]] - totals[:, first[:-1]]
                    best = np.where(lettered, phrases.argmin(axis=0), len(automata))
                    lowest = np.sort(phrases, axis=0)
                    score = 1 - lowest[0] / np.maximum(lowest[1], 1) if len(automata) > 1 else np.ones(len(parts))
                    score = np.where(lettered, score, 0.0)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names[best], pa.string()), pa.array(score)], schema.names)

    return rows.mapInArrow(tidy(identify), schema).withColumnRenamed("id", id)
