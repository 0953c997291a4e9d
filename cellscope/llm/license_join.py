"""License notices found by an exact set-similarity join.

Every text is cut into overlapping word blocks; every notice template is a set
of words.  A block matches a template when it holds at least ``threshold`` of
the template's words.  All such pairs are found, none is guessed:

* template words are ordered from globally rare to globally frequent, by
  counts over the whole corpus;
* *prefix filter*: a matching block must hold one of the template's rarest
  ``size - needed + 1`` words, so only those are looked up while reading;
* *length filter*: a block with fewer distinct words than needed cannot match;
* *positional filter*: when the first shared prefix word is the i-th rarest,
  at most ``size - i`` words can be shared.

Templates that are phrases additionally report every place where their words
stand consecutively.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.texts import collect_per_task, letter_words, map_texts


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, whether they must stand together, and which
    of them must do so because only they tell it from its relatives."""

    label: str
    text: str
    phrase: bool = False
    telling: str = ""

    def words(self) -> list[bytes]:
        return letter_words(self.text)


# Short phrases whose every consecutive occurrence is reported.
PHRASES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
)

# Usual wording of common notices; most of the words must stand in one block.
NOTICES = (
    Template("cc-by-nc-notice", "licensed under CC BY-NC 4.0", telling="by nc"),
    Template("cc-by-nc-notice", "licensed under a Creative Commons Attribution NonCommercial 4.0 International License",
             telling="attribution noncommercial"),
    Template("cc-by-sa-notice", "licensed under CC BY-SA 4.0", telling="by sa"),
    Template("cc-by-sa-notice", "licensed under a Creative Commons Attribution ShareAlike 4.0 International License",
             telling="attribution sharealike"),
    Template("gpl-3-notice", "this work is licensed under the GNU General Public License version 3",
             telling="general public license version 3"),
    Template("gpl-3-notice", "you can redistribute it and or modify it under the terms of the GNU General Public License as "
                             "published by the Free Software Foundation either version 3 of the License or at your option "
                             "any later version", telling="version 3 of the license"),
    Template("gpl-2-notice", "you can redistribute it and or modify it under the terms of the GNU General Public License as "
                             "published by the Free Software Foundation either version 2 of the License or at your option "
                             "any later version", telling="version 2 of the license"),
    Template("lgpl-notice", "redistribute it under the terms of the GNU Lesser General Public License",
             telling="lesser general public license"),
    Template("agpl-notice", "redistribute it under the terms of the GNU Affero General Public License",
             telling="affero general public license"),
    Template("apache-2-notice", "licensed under the Apache License Version 2.0 the License you may not use this file "
                                "except in compliance with the License", telling="apache license version 2"),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of "
                           "this software and associated documentation files the Software to deal in the Software "
                           "without restriction", telling="deal in the software"),
    Template("isc-notice", "permission to use copy modify and or distribute this software for any purpose with or without "
                           "fee is hereby granted provided that the above copyright notice appears in all copies"),
    Template("bsd-notice", "redistribution and use in source and binary forms with or without modification "
                           "are permitted provided that the following conditions are met"),
    Template("mpl-2-notice", "subject to the terms of the Mozilla Public License v 2.0", telling="mozilla public license"),
    Template("public-domain-notice", "dedicated to the public domain by waiving all copyright and related rights",
             telling="public domain"),
)

MATCH = ("label", "phrase", "first_word", "last_word", "containment")
MATCH_FIELDS = ("n_words long, matches array<struct<label:string,phrase:boolean,"
                "first_word:long,last_word:long,containment:double>>")


def template_word_counts(docs: DataFrame, templates: tuple[Template, ...]) -> dict[bytes, int]:
    """How often each template word occurs in the whole corpus (one row per word)."""
    vocabulary = frozenset(w for t in templates for w in t.words())

    def start():
        counts: Counter = Counter()

        def take(batch: dict) -> None:
            for text in batch["text"]:
                counts.update(filter(vocabulary.__contains__, letter_words(text)))

        return take, lambda: [(w.decode(), n) for w, n in counts.items()]

    per_task = collect_per_task(docs.select("text"), "word string, n long", start)
    total = per_task.groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {row["word"].encode(): row["n"] for row in total}


class BlockJoin:
    """The templates' inverted prefix index, probed with one text at a time."""

    def __init__(self, templates: tuple[Template, ...], counts: dict[bytes, int], threshold: float):
        self.templates = templates
        self.words = [t.words() for t in templates]
        self.telling = [b" %s " % b" ".join(letter_words(t.telling)) if t.telling else b"" for t in templates]
        self.step = max((len(w) for w in self.words), default=1)
        self.sets, self.needed, self.index = [], [], {}
        for number, (template, words) in enumerate(zip(templates, self.words, strict=True)):
            ordered = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
            needed = len(ordered) if template.phrase else ceil(threshold * len(ordered) - 1e-9)
            self.sets.append(frozenset(ordered))
            self.needed.append(needed)
            for rank, word in enumerate(ordered[:len(ordered) - needed + 1]):
                self.index.setdefault(word, []).append((number, rank))

    def matches(self, words: list[bytes]) -> list[tuple[str, bool, int, int, float]]:
        """Blocks start every ``step`` words and are twice as long, so each
        passage as long as a template lies wholly in one of them."""
        step, index = self.step, self.index
        firsts: dict[tuple[int, int], int] = {}
        for place in [i for i, w in enumerate(words) if w in index]:
            for block in {max(place // step - 1, 0), place // step}:
                for number, rank in index[words[place]]:
                    key = (block, number)
                    firsts[key] = min(rank, firsts.get(key, rank))
        found, block_words = {}, {}
        for (block, number), rank in firsts.items():
            needed, wanted = self.needed[number], self.sets[number]
            if len(wanted) - rank < needed:
                continue
            if block not in block_words:
                block_words[block] = set(words[block * step:(block + 2) * step])
            held = block_words[block]
            if len(held) < needed or (shared := len(held & wanted)) < needed:
                continue
            template, start = self.templates[number], block * step
            if not template.phrase:
                if self.telling[number] not in b" %s " % b" ".join(words[start:start + 2 * step]):
                    continue
                places = [i for i in range(start, min(start + 2 * step, len(words))) if words[i] in wanted]
                found[number, places[0]] = (template.label, False, places[0], places[-1], shared / len(wanted))
                continue
            phrase = self.words[number]
            for i in range(start, min(start + 2 * step, len(words)) - len(phrase) + 1):
                if words[i] == phrase[0] and words[i:i + len(phrase)] == phrase:
                    found[number, i] = (template.label, True, i, i + len(phrase) - 1, 1.0)
        return sorted(found.values(), key=lambda m: (m[2], m[3], m[0]))


def find_notices(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES,
                 threshold: float = 0.8) -> DataFrame:
    """``(doc_id, n_words, matches)`` for every document.

    ``matches`` lists label, kind, first and last word (from 0) and share of the
    template's words held.  A null or empty text has no words and no matches;
    repeated rows each get a row; other columns are ignored.  The templates are a
    list in code, so every task holds them.
    """
    counts = template_word_counts(docs, templates)

    def start():
        join = BlockJoin(templates, counts, threshold)

        def values(texts):
            sizes, found = [], []
            for text in texts:
                words = letter_words(text)
                sizes.append(len(words))
                found.append([dict(zip(MATCH, m, strict=True)) for m in join.matches(words)])
            return sizes, found

        return values

    return map_texts(docs, MATCH_FIELDS, start)


def notice_summary(found: DataFrame) -> DataFrame:
    """One line per document: counts, first and last phrase, labels and a score."""
    phrases = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(phrases, lambda m: m["first_word"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))
