"""Find credentials in texts with one automaton for all rules.

The rules' regular expressions become a single deterministic automaton that
reads every byte once. Only the short stretches in which it completes a rule are
matched by the expressions themselves, which gives the exact spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.automaton import Automaton
from podium.llm.texts import byte_slices, release_memory, utf8


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of ``pattern`` whose last group, or else whole, has ``at_least`` characters.

    ``probe`` is what the automaton looks for where the pattern alone would
    stop it too often or is beyond it; it must match within every match that
    counts, and be under way or complete up to that match's end.
    """

    kind: str
    pattern: bytes
    at_least: int = 1
    probe: bytes | None = None


BASE_RULES = (
    Rule("assign", rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", rb"AKIA[A-Z0-9]+", 16),
    Rule("hex", rb"[0-9a-f]+", 32, probe=rb"[0-9a-f]{32,}"),
)
_KEY_HEADER = rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"
#: What stands between the base64 lines of a key: white space, and the quotes, escapes and marks of code and mail.
_KEY_GAP = rb"""\s\\"'`,:;<>()|*#&+"""
#: The rest of a key file: all up to its last line or, if that is missing, the base64 lines and a shorter one behind them.
_KEY_BODY = (
    rb"(?:(?:[A-Za-z0-9/=%(gap)b]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rb"|(?:%(between)b(?:Proc-Type|DEK-Info):\x20[A-Za-z0-9,-]*+)*+"
    rb"(?:(?:%(between)b[A-Za-z0-9+/=]{20,}+)++(?:%(between)b(?=[A-Za-z]*(?:[0-9+/=]|[a-z][A-Z]))[A-Za-z0-9+/=]++)?)?)"
) % {b"gap": _KEY_GAP, b"between": rb"(?:\\r|[%b])*+" % _KEY_GAP}

#: Formats with a prefix of their own: key files, code hosts, chat, maps and signed web tokens.
MORE_RULES = (
    Rule("private_key", _KEY_HEADER + _KEY_BODY, probe=_KEY_HEADER + rb"[A-Za-z0-9/=%b-]*" % _KEY_GAP),
    Rule("code_host", rb"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat", rb"xox[abeprs]-[A-Za-z0-9-]+", 15),
    Rule("map_key", rb"AIza[A-Za-z0-9_-]+", 39),
    # A first part that no token follows is passed over whole, so that long runs of such text are read once.
    Rule(
        "web_token",
        rb"eyJ[A-Za-z0-9_-]++((?:\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)?)",
        probe=rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
    ),
)
RULES = BASE_RULES + MORE_RULES


class Scanner:
    """The rules' automaton and their expressions; small, and shipped with each job."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.automaton = Automaton([r.probe or r.pattern for r in rules])

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Per text: ``(start, rule number, end)`` in code points, ordered.

        The automaton's states take several times the room of the texts, so
        only a few megabytes of whole texts are scanned at once.
        """
        pieces = byte_slices(pa.record_batch([texts], ["text"]), "text")
        return [spans for piece in pieces for spans in self._spans(piece.column("text"))]

    def _spans(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        data, lengths = utf8(texts)
        states, first = self.automaton.run(data, lengths)
        hits = np.flatnonzero(self.automaton.final[states])
        out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        if not len(hits):
            return out
        idle = np.flatnonzero(states == 0)
        behind = np.searchsorted(idle, hits)
        owner = np.searchsorted(first, hits, side="right") - 1
        starts = np.cumsum(lengths) - lengths
        expressions = [re.compile(r.pattern) for r in self.rules]
        done = -1
        for text, k in zip(owner.tolist(), behind.tolist()):
            if k == done and text == last:
                continue
            done, last = k, text
            a = max(idle[k - 1] + 1 if k else 0, first[text]) - first[text]
            b = min(idle[k] - first[text] if k < len(idle) else lengths[text], lengths[text])
            whole = data[starts[text] : starts[text] + lengths[text]]
            stretch = whole[a:b].tobytes()
            for number, (rule, expression) in enumerate(zip(self.rules, expressions)):
                for match in expression.finditer(stretch):
                    if len(match[match.lastindex or 0]) >= rule.at_least:
                        out[text].append((a + match.start(), number, a + match.end()))
        for text, found in enumerate(out):
            if found:
                # Offsets so far count bytes; a code point begins at each byte that continues none.
                whole = data[starts[text] : starts[text] + lengths[text]]
                points = np.concatenate([[0], np.cumsum((whole & 0xC0) != 0x80)])
                out[text] = sorted((int(points[s]), n, int(points[e])) for s, n, e in found)
        return out


@lru_cache(maxsize=4)
def scanner_of(rules: tuple[Rule, ...]) -> Scanner:
    """Compiling takes seconds, so a driver does it once for each set of rules."""
    return Scanner(rules)


_SPANS = "array<struct<kind:string,start:long,end:long>>"


def secret_spans(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """All secrets of a text as ``kind, start, end`` (code points, end exclusive), by start, then rule.

    A null or empty text has none. Spans of different rules may overlap.
    """
    scanner = scanner_of(rules)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(_SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        found = scanner.spans(texts)
        release_memory()
        return pa.array([[{"kind": rules[n].kind, "start": s, "end": e} for s, n, e in spans] for spans in found], kind)

    return scan(F.col(text) if isinstance(text, str) else text)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, spans`` for every row; rows without a secret have an empty list."""
    return docs.select(F.col(id), secret_spans(F.col(text).cast("string"), rules).alias("spans"))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        longer = F.concat(done["out"], between, F.lit(mask))
        return F.struct(
            F.when(span["start"] >= done["at"], longer).otherwise(done["out"]).alias("out"), F.greatest(done["at"], span["end"]).alias("at")
        )

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, state, step, rest)).otherwise(text)
