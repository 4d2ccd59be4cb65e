"""Finding licence notices in documents, and the licence families of each.

Every line of every text is classified in overlapping windows of some words, so that a notice
counts the same in a short line and in a text without line breaks. The classifier is a multinomial
logistic regression on hashed word pairs and single words. Its examples are notices in
many wordings, embedded at random, against text of the corpus itself, which teaches the
class of everything else, and against names of licences that grant nothing. A family counts
where it is likelier than everything else and its name or identifier stands there, or most of a
sentence of its licence text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.words import LETTERS, Words, buffer, find_words, map_texts, windows

CELLS = 1 << 12
SHINGLE = 5
#: Words from one window to the next, and how many such steps the windows span.
STEP = 4
SPANS = (2, 4)
LONGEST = STEP * SPANS[-1]
#: What names a family. Names that are also plain words count only beside others.
NAMES = {
    "agpl": ["GNU Affero General Public License", "Affero General Public License", "Affero GPL", "AGPL", "AGPLv3"],
    "apache": ["Apache License", "Apache Licence", "Apache Software License", "Apache Public License", "Apache 2.0", "Apache v2", "Apache 2 License", "ASL 2.0", "Apache licensed", "apache.org/licenses"],
    "bsd": ["BSD License", "BSD Licence", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "2-Clause BSD", "3-Clause BSD", "0BSD", "BSD-style License", "New BSD", "Modified BSD", "Simplified BSD",
            "BSD licensed", "License BSD", "Identifier BSD", "under BSD", "under the BSD", "or BSD"],
    "boost": ["Boost Software License", "Boost License", "BSL 1.0", "boost.org/LICENSE"],
    "cc": ["Creative Commons", "CC BY", "CC0", "creativecommons.org"],
    "epl": ["Eclipse Public License", "Eclipse Public Licence", "EPL", "eclipse.org/legal"],
    "gpl": ["GNU General Public License", "GNU General Public Licence", "GNU Public License", "the General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "isc": ["ISC License", "ISC Licence", "ISC licensed", "License ISC", "Licenses ISC", "Identifier ISC", "under ISC", "under the ISC", "or ISC"],
    "lgpl": ["Lesser General Public License", "Lesser General Public Licence", "Library General Public License", "Lesser GPL", "LGPL", "LGPLv2", "LGPLv3"],
    "mit": ["MIT License", "MIT Licence", "MIT/X11", "MIT licensed", "MIT-style License", "License MIT", "Licenses MIT", "Identifier MIT", "under MIT", "under the MIT", "or MIT"],
    "mpl": ["Mozilla Public License", "Mozilla Public Licence", "MPL", "MPLv2"],
    "public domain": ["public domain", "Unlicense", "unlicense.org"],
}
#: Names as notices use them, to learn from.
TITLES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3", "AGPL-3.0-only"],
    "apache": ["Apache License", "Apache-2.0", "Apache License, Version 2.0", "Apache Software License"],
    "bsd": ["BSD License", "BSD-2-Clause", "BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause"],
    "boost": ["Boost Software License", "Boost Software License, Version 1.0", "BSL-1.0", "Boost License"],
    "cc": ["CC BY", "CC BY-SA", "CC BY-NC", "CC BY-ND", "CC BY-NC-SA", "CC0", "Creative Commons Attribution", "Creative Commons Attribution-ShareAlike", "Creative Commons License"],
    "epl": ["Eclipse Public License", "EPL", "EPL-2.0", "Eclipse Public License - v 2.0"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0-or-later"],
    "isc": ["ISC License", "ISC"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL", "LGPLv3", "LGPL-2.1-or-later"],
    "mit": ["MIT License", "MIT", "MIT Licence"],
    "mpl": ["Mozilla Public License", "MPL", "MPL-2.0"],
    "public domain": ["public domain", "Unlicense", "public domain dedication"],
}
VERSIONS = ["", "", "", " 2.0", " 3.0", " 4.0", ", version 2", ", Version 2.0", " version 3", " v2", " v. 2.0", " 4.0 International License", " or later", " and the {other}", " or the {other}", " OR {other}"]
WORDINGS = ["Licensed under the {}", "Licensed under {}", "Released under the {}", "Released under {}", "Distributed under the {}", "Distributed under the terms of the {}", "Published under {}",
            "This project is licensed under the {}", "This work is licensed under a {}", "This program is free software under the terms of the {}", "is made available under the {}",
            "is subject to the terms of the {}", "Available under the {}", "Provided under the {}", "covered by the {}", "Dual licensed under the {}", "may be used under the {}", "SPDX-License-Identifier: {}",
            "SPDX-License-Identifier: {}", "License: {}", "{}", "{}", "{}", "{} licensed", "{} licensed", "_ is {} licensed", "_ _ {} licensed", "Use of this source code is governed by a {}", "See the {} for more details", "You should have received a copy of the {}", "Released into the {}", "dedicated to the {}", "you can redistribute it and/or modify it under the {}"]
#: How text speaks of what shares a name with a licence. Blanks beside the name are filled with words of the corpus.
MENTIONS = ["at {}", "{} professors", "under {} professors", "the {} campus", "{} students", "from {}", "of the {} team", "under the {} banner", "{} engineers", "a {} graduate", "the {} license plate", "went to {}",
            "_ under {} _", "_ {} _", "_ under the {} _", "_ the {} _ _", "_ at {} or _", "_ or {} _", "{} next year", "joined {} in 1999", "the history of {}", "{} was founded"]
BARE = ["MIT", "MIT", "MIT", "BSD", "ISC", "Apache", "Apache", "Boost", "Eclipse", "Mozilla", "EPL", "MPL", "GNU"]
#: Sentences of licence texts, and of the notices they ask for, that do not name the licence.
TEXTS = {
    "apache": ["you may not use this file except in compliance with the License",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
               "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation",
            "may be used to endorse or promote products derived from this software without specific prior written permission"],
    "cc": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "boost": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
            "THE SOFTWARE IS PROVIDED AS IS AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE"],
    "public domain": ["This is free and unencumbered software released into the", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
            "THE SOFTWARE IS PROVIDED AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY"],
}
#: What speaks of licences without granting one.
OTHER = ["a driving license is required for this position", "the license of the restaurant was renewed by the city", "all rights reserved", "read our privacy policy and terms of use",
         "the software costs nothing for students and the public", "the general public is free to use the library under the supervision of staff",
         "version 2.0 of the work was released in the source country", "he was granted permission to copy the documents free of charge", "licensed practical nurses work under the head of the ward"]


def _text_words(texts: list[str]) -> Words:
    return find_words(*buffer(pa.array(texts, pa.string())), LETTERS)


def _cells(words: Words) -> np.ndarray:
    """The cell of each word, and that of the pair it starts, in two columns."""
    pair = np.append(words.windows(2), np.uint64(0)) if len(words.hashes) else words.hashes
    return np.column_stack((words.hashes >> np.uint64(52), pair >> np.uint64(52))).astype(np.int32)


def paragraphs(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of each line that has any."""
    breaks = np.cumsum(data == 10)[words.starts] if len(words.starts) else words.starts
    text = words.text_of()
    start = np.flatnonzero(np.concatenate(([True], (np.diff(breaks) > 0) | (np.diff(text) > 0)))[: len(text)])
    return start, np.diff(np.concatenate((start, [len(text)])))


def pieces(start: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each piece of ``STEP`` words or fewer that lines are cut into, and its line."""
    count = -(-many // STEP)
    line = np.repeat(np.arange(len(many)), count)
    return start[line] + STEP * (np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)), line


class Notices:
    """The names and sentences that confirm a family, as digests of their runs of up to ``SHINGLE`` words."""

    def __init__(self):
        known = [(f, t) for f in NAMES for t in NAMES[f] + TEXTS.get(f, [])]
        words = _text_words([t for _, t in known])
        self.families = np.array([f for f, _ in known])
        self.reach = int(np.diff(words.bounds).max())
        runs: dict[int, list[tuple[np.ndarray, int]]] = {}
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            size = int(min(SHINGLE, b - a))
            runs.setdefault(size, []).append((windows(words.hashes[a:b], size), i))
        self.runs = {size: (np.concatenate([d for d, _ in own]), np.repeat([i for _, i in own], [len(d) for d, _ in own])) for size, own in runs.items()}
        self.count = sum(np.bincount(i, minlength=len(known)) for _, i in self.runs.values())

    def texts_with(self, words: Words) -> np.ndarray:
        """The texts that hold any of the runs."""
        text = words.text_of()
        return np.unique(np.concatenate([text[: len(whole)][np.isin(words.windows(size), known) & whole] for size, (known, _) in self.runs.items() for whole in [words.whole(size)]]))

    def confirm(self, hashes: np.ndarray, start: int, stop: int, low: int, high: int) -> dict[str, float]:
        """For each family with a run that touches the words ``start`` to ``stop``, the largest share of a name or sentence there and around, within words ``low`` to ``high``."""
        touched, around = np.zeros(len(self.count)), np.zeros(len(self.count))
        for size, (known, owner) in self.runs.items():
            for total, reach in ((touched, size - 1), (around, self.reach)):
                total += np.bincount(owner, np.isin(known, windows(hashes[max(low, start - reach) : min(high, stop + reach)], size)), len(total))
        best: dict[str, float] = {}
        for i in np.flatnonzero(touched):
            best[self.families[i]] = max(best.get(self.families[i], 0.0), float(around[i] / self.count[i]))
        return best


@dataclass
class LicenseModel:
    weights: np.ndarray  # a column for everything else, then one for each family
    temperature: float
    notices: Notices

    def find(self, cells: np.ndarray, start: np.ndarray, many: np.ndarray, least: float) -> list[tuple[int, int, int, np.ndarray]]:
        """Line, first word and end of each window where a family is likelier than everything else, and the probability of each beside that alone."""
        first, line = pieces(start, many)
        bounds = np.append(first, len(cells))
        total = np.zeros((len(first) + 1, self.weights.shape[1]))
        np.cumsum(np.add.reduceat(self.weights[cells[:, 0]] + self.weights[cells[:, 1]], first, axis=0), axis=0, out=total[1:])
        at, line_end, found = np.arange(len(first)), np.searchsorted(line, line, side="right"), []
        for span in SPANS:
            one = at[(at + span <= line_end) | np.append(True, line[1:] != line[:-1])]  # a shorter line is one window
            end = np.minimum(one + span, line_end[one])
            size = bounds[end] - bounds[one]
            score = ((total[end] - total[one]) / np.sqrt(2 * size)[:, None] + self.weights[-1]) / self.temperature
            chance = 1 / (1 + np.exp(np.clip(score[:, :1] - score[:, 1:], -50, 50)))
            seen = (chance >= least).any(axis=1)
            found += zip(line[one][seen].tolist(), bounds[one][seen].tolist(), bounds[end][seen].tolist(), chance[seen], strict=True)
        return found


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _examples(sample: list[str], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Windows of text and their classes: the corpus, and notices alone or among words of the corpus."""
    lines = [t.split() for t in sample]
    filler = np.array([w for t in lines for w in t] or ["the"], dtype=object)
    around = lambda n: " ".join(rng.choice(filler, n)) if n else ""

    def part(words: list[str]) -> str:
        at = rng.integers(0, max(1, len(words) - LONGEST + 1))
        return " ".join(words[at : at + LONGEST])

    fill = lambda said: " ".join(rng.choice(filler) if w == "_" else w for w in said.split())
    texts = [part(t) for t in lines for _ in range(2)]
    classes = [0] * len(texts)
    titles = [t for own in TITLES.values() for t in own]
    for k, family in enumerate(("", *NAMES)):
        for i in range(300 if family else 2000):
            if not family and i % 5 == 0:
                said = rng.choice(OTHER)
            elif not family:
                said = fill(rng.choice(MENTIONS).format(rng.choice(BARE)))
            elif family in TEXTS and i % 3 == 0:
                said = part(rng.choice(TEXTS[family]).split())
            else:
                said = fill(rng.choice(WORDINGS).format(rng.choice(TITLES[family]) + rng.choice(VERSIONS).format(other=rng.choice(titles))))
            room = max(0, LONGEST - len(said.split())) if i % 2 else 0
            before = rng.integers(0, room + 1)
            texts.append(f"{around(before)} {said} {around(rng.integers(0, room - before + 1))}")
            classes.append(k)
    return texts, np.array(classes)


def fit_licenses(documents: DataFrame, text: str = "text", sample_by: str = "doc_id", paragraph_count: int = 2000, paragraph_chars: int = 5000) -> LicenseModel:
    """A model from the known notices and about ``paragraph_count`` paragraphs of the corpus.

    The paragraphs are drawn by a hash of their text and their document's ``sample_by``,
    from all documents, so the driver holds a bounded sample; to teach the class of
    everything else, ``paragraph_chars`` of each are enough. Those that hold a notice
    are left out of it. This bounds what is learned from, not what is scanned.
    """
    rng = np.random.default_rng(11)
    lines = documents.where(F.col(text).isNotNull()).select(F.explode(F.split(text, "\n")).alias("line"), F.col(sample_by).alias("key")).where("line != ''")
    total = documents.agg(F.sum(F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"))) + 1)).first()[0] or 0
    sample = [] if not total else [r[0] for r in lines.where(F.pmod(F.xxhash64("line", "key"), F.lit(1 << 30)) < (1 << 30) * min(1.0, paragraph_count / total)).select(F.substring("line", 1, paragraph_chars)).toLocalIterator()]
    model = LicenseModel(np.zeros((CELLS + 1, len(NAMES) + 1), dtype=np.float32), 1.0, Notices())
    noticed = set(model.notices.texts_with(_text_words(sample)).tolist())
    clean = [t for i, t in enumerate(sample) if i not in noticed and t.strip()]
    texts, classes = _examples(clean, rng)
    words = _text_words(texts)
    cells = _cells(words)
    x = np.zeros((len(texts), CELLS + 1), dtype=np.float32)
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        x[i, :CELLS] = np.bincount(cells[a:b].ravel(), minlength=CELLS) / np.sqrt(2 * max(1, b - a))
    x[:, -1] = 1
    target = np.eye(len(NAMES) + 1, dtype=np.float32)[classes]
    learn = rng.random(len(texts)) < 0.8
    own, goal = x[learn], target[learn]
    step = np.zeros_like(model.weights)
    for _ in range(80):  # gradient descent with momentum
        step = np.float32(0.9) * step + own.T @ (goal - softmax(own @ model.weights)) / np.float32(len(own)) - np.float32(1e-5) * model.weights
        model.weights += 4 * step
    # The temperature that makes the probabilities of examples not learned from honest.
    held = x[~learn] @ model.weights
    loss = {t: -np.log(softmax(held / t)[target[~learn] > 0] + 1e-9).mean() for t in np.geomspace(0.1, 5, 30)}
    model.temperature = float(min(loss, key=loss.get))
    return model


def scan_licenses(documents: DataFrame, model: LicenseModel, text: str = "text", keep: list[str] | None = None,
                  least_probability: float = 0.5, least_similarity: float = 0.8) -> DataFrame:
    """The licence notices in every document.

    Adds ``n_paragraphs``; ``licenses``, the families found, sorted; and ``notices``, for
    each family in each line its ``paragraph`` (lines with words, from 0), ``family``,
    ``probability`` of that family against no notice at all, and ``similarity``: 1 if the family is named, else
    the share of the closest sentence's five-word shingles. A line that names several
    families has a notice of each. Null and empty texts have no paragraphs. Known
    are the families of ``NAMES``, in English.
    """
    place = {family: i for i, family in enumerate(NAMES)}

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, offsets = buffer(texts)
        words = find_words(data, offsets, LETTERS)
        start, many = paragraphs(data, words)
        text_of, best = words.text_of()[start], {}
        for p, a, b, chance in model.find(_cells(words), start, many, least_probability) if len(start) else ():
            t = text_of[p]
            for family, similarity in model.notices.confirm(words.hashes, a, b, words.bounds[t], words.bounds[t + 1]).items():
                likely = float(chance[place[family]])
                if similarity >= least_similarity and likely >= least_probability:
                    best[p, family] = max(best.get((p, family), (0.0, 0.0)), (similarity, likely))
        found = [[] for _ in range(len(texts))]
        for (p, family), (similarity, chance) in sorted(best.items()):
            t = text_of[p]
            found[t].append({"paragraph": int(p - np.searchsorted(text_of, t)), "family": str(family), "probability": chance, "similarity": similarity})
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64())]))
        return [pa.array(np.bincount(text_of, minlength=len(texts))), pa.array([sorted({n["family"] for n in f}) for f in found], pa.list_(pa.string())), pa.array(found, kind)]

    fields = "n_paragraphs long, licenses array<string>, notices array<struct<paragraph:int,family:string,probability:double,similarity:double>>"
    return map_texts(documents, text, compute, fields, documents.columns if keep is None else keep)
