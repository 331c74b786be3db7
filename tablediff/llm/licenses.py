"""License notices in text, found by ordered signature rules.

A rule is a regular expression over the words of a text, with a label and a priority. Rules are only tried on texts
that have their keyword. Where detections overlap, the one with the higher priority suppresses those within it, so a notice that names
"GNU Lesser General Public License 2.1" is not reported as the plain General Public License too.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm.common import documents, slices, utf8, word_bounds

# digits, lower-case letters and every byte of other characters make words; A-Z are lower-cased before
IS_WORD = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b > 127 for b in range(256)])
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Phrases that are always reported, wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    keywords: tuple[bytes, ...]  # one for each alternative; a text without any of them can't match
    hints: tuple[bytes, ...]  # the same, but shared by as many rules as possible
    priority: int


# label: names as a pattern over words, versions
LICENSES = {
    "apache": ("apache( software)? licen[sc]e|asl", "1.0 1.1 2.0"),
    "gpl": ("(gnu )?general public licen[sc]e|gnu gpl|gpl", "1.0 2.0 3.0"),
    "lgpl": ("(gnu )?(lesser|library) general public licen[sc]e|(gnu )?lgpl", "2.0 2.1 3.0"),
    "agpl": ("(gnu )?affero general public licen[sc]e|(gnu )?agpl", "1.0 3.0"),
    "gfdl": ("(gnu )?free documentation licen[sc]e|gfdl", "1.1 1.2 1.3"),
    "mpl": ("mozilla public licen[sc]e|mpl", "1.0 1.1 2.0"),
    "epl": ("eclipse public licen[sc]e|epl", "1.0 2.0"),
    "cpl": ("common public licen[sc]e", "1.0"),
    "ipl": ("ibm public licen[sc]e", "1.0"),
    "cddl": ("common development and distribution licen[sc]e|cddl", "1.0 1.1"),
    "eupl": ("european union public licen[sc]e|eupl", "1.0 1.1 1.2"),
    "cc-by": ("creative commons attribution|cc by", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-sa": ("creative commons attribution share ?alike|cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc": ("creative commons attribution non ?commercial|cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nd": ("creative commons attribution no ?deriv(ative)?s|cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc-sa": ("creative commons attribution non ?commercial share ?alike|cc by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc-nd": ("creative commons attribution non ?commercial no ?deriv(ative)?s|cc by nc nd", "1.0 2.0 2.5 3.0 4.0"),
    "cc0": ("cc0", "1.0"),
    "mit": ("(the )?mit licen[sc]e|mit x11 licen[sc]e", ""),
    "bsd": ("bsd( style)? licen[sc]e|(new|modified|simplified|revised) bsd( licen[sc]e)?", ""),
    "bsd-2-clause": ("(2|two) clause bsd( licen[sc]e)?|bsd 2 clause( licen[sc]e)?", ""),
    "bsd-3-clause": ("(3|three) clause bsd( licen[sc]e)?|bsd 3 clause( licen[sc]e)?", ""),
    "isc": ("isc licen[sc]e", ""),
    "zlib": ("zlib( libpng)? licen[sc]e", ""),
    "boost": ("boost software licen[sc]e", "1.0"),
    "artistic": ("artistic licen[sc]e", "1.0 2.0"),
    "python": ("python( software foundation)? licen[sc]e|psf licen[sc]e", "2.0"),
    "php": ("php licen[sc]e", "3.0 3.01"),
    "ofl": ("(sil )?open font licen[sc]e", "1.0 1.1"),
    "osl": ("open software licen[sc]e", "1.0 1.1 2.0 2.1 3.0"),
    "afl": ("academic free licen[sc]e", "1.1 1.2 2.0 2.1 3.0"),
    "ms-pl": ("microsoft public licen[sc]e", ""),
    "ms-rl": ("microsoft reciprocal licen[sc]e", ""),
    "lppl": ("latex project public licen[sc]e", "1.0 1.1 1.2 1.3"),
    "cecill": ("cecill( free software licen[sc]e)?", "1.0 1.1 2.0 2.1"),
    "sspl": ("server side public licen[sc]e", "1.0"),
    "elastic": ("elastic licen[sc]e", "1.0 2.0"),
    "unlicense": ("unlicense", ""),
    "wtfpl": ("wtfpl|do what the fuck you want to public licen[sc]e", ""),
    "postgresql": ("postgresql licen[sc]e", ""),
    "openssl": ("openssl licen[sc]e", ""),
}
# Other notices: label, pattern, priority.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 4),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 4),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", 4),
    ("public-domain", "(in|into|to|released to) the public domain|public domain dedication", 2),
    ("copyright", "copyright( c)?( [0-9]{4})+", 1),
    ("proprietary", "proprietary and confidential|confidential and proprietary", 2),
]


def license_rules() -> list[Rule]:
    """Rules for every license, by what is said of it, the most telling first.

    Priority 4 is a machine-readable tag or the license's own text, 3 a grant ("licensed under ..."), 2 a
    name with its version, 1 a bare name.
    """
    rules = [_rule(label, pattern, pattern, priority) for label, pattern, priority in NOTICES]
    for label, (alternatives, versions) in LICENSES.items():
        names = f"(?:{alternatives})"
        tag = label.replace("-", " ")
        grant = f"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?{names}"
        for version in versions.split():
            major, _, minor = version.partition(".")
            number = f"(?: licen[sc]e| international| unported)?(?: version)? v?{major}(?: {minor})" + ("?" if minor == "0" else "")
            exact = f"{label}-{version}"
            rules.append(_rule(exact, f"spdx licen[sc]e identifier {tag} {major} {minor}(?: only| or later)?", "spdx licen[sc]e", 4))
            rules.append(_rule(exact, grant + number, alternatives, 3))
            rules.append(_rule(exact, names + number, alternatives, 2))
        rules.append(_rule(label, f"spdx licen[sc]e identifier {tag}", "spdx licen[sc]e", 4))
        rules.append(_rule(label, grant, alternatives, 3))
        rules.append(_rule(label, names, alternatives, 1))
    return sorted(rules, key=lambda r: -r.priority)


def _literals(names: str) -> list[list[str]]:
    """For each alternative of ``names``, the pieces of words that every match has."""
    while (flat := re.sub(r"\([^()]*\)[?+]?", "\0", names)) != names:
        names = flat
    names = re.sub(r"\[[^]]*\]|.[?*]", "\0", names)
    return [re.findall(r"\w+", alternative) for alternative in names.split("|")]


def _rule(label: str, pattern: str, names: str, priority: int) -> Rule:
    """A rule that is tried on texts with a keyword of ``names``, a part of ``pattern`` that every match has."""
    literals = _literals(names)
    keywords = {max((x for x in found if x != "licen"), key=len).encode() for found in literals}
    hints = {b"licen" if "licen" in found else max(found, key=len).encode() for found in literals}
    return Rule(label, re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()), tuple(sorted(keywords)), tuple(sorted(hints)), priority)


def _phrase_rules(phrases: dict[str, str]) -> list[Rule]:
    return [_rule(label, phrase, phrase, 0) for phrase, label in phrases.items()]


def detect(words: bytes, rules: Sequence[Rule]) -> list[tuple[int, int, str, int]]:
    """``(start, end, label, priority)`` of the detections in space-joined ``words`` that stand.

    A detection falls if it lies within one of higher priority, or of the same priority and longer. Of two
    equal ones the first by label stands.
    """
    found = [(m.start(), m.end(), r.label, r.priority) for r in rules if any(k in words for k in r.keywords) for m in r.pattern.finditer(words)]
    found.sort(key=lambda d: (-d[3], d[0] - d[1], d[0], d[2]))
    kept: list[tuple[int, int, str, int]] = []
    # the kept detections that lie in no other one; their starts and ends both ascend
    starts: list[int] = []
    ends: list[int] = []
    for d in found:
        at = bisect_right(starts, d[0])
        if at and ends[at - 1] >= d[1]:
            continue
        kept.append(d)
        first, last = bisect_left(starts, d[0]), bisect_right(ends, d[1])
        starts[first:last], ends[first:last] = [d[0]], [d[1]]
    return sorted(kept)


DETECTIONS = "array<struct<word: bigint, words: int, label: string, priority: int>>"


def scan(docs: DataFrame, rules: Sequence[Rule] | None = None, phrases: dict[str, str] = PHRASES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, detections`` per row: where in the text which license is named.

    A detection has its first word (from 0), its length in words, its label and its priority. Those of
    ``phrases`` have priority 0 and are never suppressed. A NULL text reads as empty.
    """
    rules = license_rules() if rules is None else list(rules)
    always = _phrase_rules(phrases)
    # texts with none of these are not split into words
    hints = sorted({hint for rule in (*rules, *always) for hint in rule.hints})
    kind = pa.list_(pa.struct([("word", pa.int64()), ("words", pa.int32()), ("label", pa.string()), ("priority", pa.int32())]))

    def places(text: bytes) -> list[dict]:
        text = text.lower()
        if not any(hint in text for hint in hints):
            return []
        words = b" ".join(WORD.findall(text))
        found = [(m.start(), m.end(), r.label, 0) for r in always for m in r.pattern.finditer(words)] + detect(words, rules)
        spaces = np.flatnonzero(np.frombuffer(words, dtype=np.uint8) == ord(" "))
        at = [np.searchsorted(spaces, [d[i] for d in found]).tolist() for i in (0, 1)]
        return [
            {"word": first, "words": last - first + 1, "label": label, "priority": priority}
            for first, last, (_, _, label, priority) in zip(*at, found)
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "t"):
            data, offsets = utf8(part.column(1))
            first = word_bounds(IS_WORD[data], offsets)[2]
            all_text = data.tobytes()
            found = [places(all_text[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first)), pa.array(found, kind)], ["k", "n_words", "detections"])

    rows = docs.select(F.col(key).cast("bigint").alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(run, f"k bigint, n_words bigint, detections {DETECTIONS}").withColumnRenamed("k", key)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document, and how sure the clearest notice is.

    ``score`` is 1 for a tag or a license's own text, then 0.75, 0.5 and 0.25 for a grant, a
    name with a version, and a bare name or phrase; 0 if nothing is found.
    """
    base = F.filter("detections", lambda d: d.priority == 0)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d.label))), ",")
    best = F.array_max(F.transform("detections", lambda d: F.greatest(d.priority, F.lit(1))))
    return scan(documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d.word)).alias("first_word"),
        F.array_max(F.transform(base, lambda d: d.word)).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        (F.coalesce(best, F.lit(0)) / 4).alias("score"),
    )
