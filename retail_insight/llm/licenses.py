"""Find licence statements: fixed phrases, and text blocks that contain a known statement.

The second part is an exact set-similarity join between text blocks and licence
templates.  Template words are ordered by how rare they are in the whole corpus.
A block can only contain enough of a template if it holds one of the template's
rarest words; block length and the position of that word rule out most other candidates
before the sets are compared.  What is left must also have the words in order and close together, and where
several templates fit the same words, the one with most of them names the licence.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import ALNUM_WORDS, Words, map_texts

#: Phrases that name a licence wherever their words stand together, with the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Statements by which licences are granted, with the label of each.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("lgpl-3", "licensed under the gnu lesser general public license version 3"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("cc-by-nc-sa-4.0", "licensed under cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "licensed under cc by nc nd 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-sa-4.0", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc0-1.0", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
    ("cc0-1.0", "released under cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
FIELDS = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>, labels array<string>, score double"


def template_frequencies(docs: DataFrame, templates: list[tuple[str, str]], text: str = "text") -> dict[bytes, int]:
    """How often each template word occurs in all texts."""
    vocabulary = sorted({w for _, t in templates for w in t.encode().split()})
    codes = Words(vocabulary, ALNUM_WORDS).hashes

    def make():
        order = np.argsort(codes)

        def work(texts):
            hashes = Words(texts, ALNUM_WORDS).hashes
            at = np.minimum(np.searchsorted(codes[order], hashes), len(codes) - 1)
            count = np.bincount(order[at[codes[order][at] == hashes]], minlength=len(codes))
            return [[count.tolist()] + [None] * (len(texts) - 1)]

        return work

    counted = map_texts(docs.select(text, F.lit(0).alias("none")), make, "counts array<bigint>", text, ["none"])
    rows = (counted.select(F.posexplode("found.counts").alias("word", "n")).groupBy("word").agg(F.sum("n").alias("n")).collect())
    found = {r["word"]: r["n"] for r in rows}
    return {w: found.get(k, 0) for k, w in enumerate(vocabulary)}


class TemplateIndex:
    """The rarest words of each template, and what must hold for a block that has one of them."""

    def __init__(self, templates: list[tuple[str, str]], frequency: dict[bytes, int], percent: int):
        self.labels = [label for label, _ in templates]
        self.texts, self.percent = [t.encode().split() for _, t in templates], percent
        self.sets = [sorted(set(t.encode().split()), key=lambda w: (frequency.get(w, 0), w)) for _, t in templates]
        self.needed = [-(-percent * len(s) // 100) for s in self.sets]
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        for k, (words, needed) in enumerate(zip(self.sets, self.needed)):
            for place, word in enumerate(words[:len(words) - needed + 1]):
                self.prefixes.setdefault(word, []).append((k, place))
        self.keys = np.sort(Words(sorted(self.prefixes), ALNUM_WORDS).hashes)

    def anchors(self, words: Words) -> np.ndarray:
        """Places of all prefix words."""
        at = np.minimum(np.searchsorted(self.keys, words.hashes), len(self.keys) - 1)
        return np.flatnonzero(self.keys[at] == words.hashes)

    def contained(self, block: set[bytes]) -> list[int]:
        """Every template of which the block holds enough words."""
        first = {}
        for word in block & self.prefixes.keys():
            for k, place in self.prefixes[word]:
                first[k] = min(place, first.get(k, place))
        return [k for k, place in first.items()  # the words before the first match are missing
                if min(len(block), len(self.sets[k]) - place) >= self.needed[k] <= len(block.intersection(self.sets[k]))]

    def statements(self, words: list[bytes]) -> dict[str, float]:
        """Label and containment of the statements in a block; where several fit, the one with most words in order counts."""
        fits = []
        for k in self.contained(set(words)):
            text = self.texts[k]
            needed, span = -(-self.percent * len(text) // 100), len(text) + len(text) // 4 + 1
            for at in range(len(words) - needed + 1):
                if words[at] in text[:len(text) - needed + 1] and (common := in_order(text, words[at:at + span])) >= needed:
                    end = next(e for e in range(at + needed, at + span + 1) if in_order(text, words[at:e]) == common)
                    fits.append((-common, len(text), at, end, self.labels[k]))
        found, taken = {}, set()
        for common, size, at, end, label in sorted(fits):
            if taken.isdisjoint(range(at, end)):
                taken.update(range(at, end))
                found[label] = max(found.get(label, 0.0), -common / size)
        return found


def in_order(text: list[bytes], words: list[bytes]) -> int:
    """The most words of ``text`` that stand in ``words`` in the same order."""
    row = [0] * (len(words) + 1)
    for word in text:
        before = 0
        for n, other in enumerate(words, 1):
            before, row[n] = row[n], before + 1 if word == other else max(row[n], row[n - 1])
    return row[-1]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  percent: int = 90, block_words: int = 64, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds to ``row`` (the carried columns) the licence statements of each text.

    ``n_base``, ``first_word`` and ``last_word`` give the places of the fixed phrases (words
    count from 0; null without any), ``base_labels`` their labels.  ``labels`` also holds
    the label of every template of which some block has ``percent`` of the words in order, with few others between them.  Blocks have
    ``block_words`` words, whatever the line breaks, and overlap by half.  ``score`` is
    the best containment, 1 for a fixed phrase and 0 without any licence.  Null texts have no words, and repeated rows
    get the same answer each.
    """
    frequency = template_frequencies(docs, templates, text)

    def make():
        index = TemplateIndex(templates, frequency, percent)
        fixed = [(p.encode().split(), label, Words([p.encode()], ALNUM_WORDS).hashes) for p, label in phrases.items()]

        def work(texts):
            words = Words(texts, ALNUM_WORDS)
            places, base, labels = [[] for _ in texts], [set() for _ in texts], [{} for _ in texts]
            for tokens, label, hashes in fixed:
                at = np.flatnonzero(words.hashes[:max(0, len(words.hashes) - len(hashes) + 1)] == hashes[0])
                for i, t in zip(at.tolist(), words.text_of(at).tolist()):
                    if i + len(tokens) <= words.first[t + 1] and words.run(i, len(tokens)) == tokens:
                        places[t].append(i - int(words.first[t]))
                        base[t].add(label)
                        labels[t][label] = 1.0
            anchors = index.anchors(words)
            done = set()
            for i, t in zip(anchors.tolist(), words.text_of(anchors).tolist()):
                for lo, hi in _blocks(words, i, t, block_words, done):
                    for label, share in index.statements(words.run(lo, hi - lo)).items():
                        labels[t][label] = max(labels[t].get(label, 0.0), share)
            return (words.counts(), [len(p) for p in places], [min(p, default=None) for p in places],
                    [max(p, default=None) for p in places], [sorted(b) for b in base], [sorted(x) for x in labels],
                    [max(x.values(), default=0.0) for x in labels])

        return work

    return map_texts(docs, make, FIELDS, text, carry).select("row", "found.*")


def _blocks(words: Words, i: int, t: int, size: int, done: set[int]) -> list[tuple[int, int]]:
    """Word ranges of the blocks of text ``t`` that hold word ``i`` and have not been looked at."""
    lo, hi = int(words.first[t]), int(words.first[t + 1])
    step = size // 2
    first = max(0, (i - lo) // step - 1)
    found = []
    for a in (lo + first * step, lo + (first + 1) * step):
        b = min(hi, a + size)
        if a <= i < b and a not in done:
            done.add(a)
            found.append((a, b))
    return found


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of every document."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), carry=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
