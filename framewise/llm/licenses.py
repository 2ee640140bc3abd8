"""Licence texts and notices in documents, by Dice similarity of word bigrams to templates.

Each line, each paragraph and the whole text of a document is compared, in lower case and
without punctuation, and so is each run of words as long as a template that shares enough
bigrams with it, wherever it begins and ends. Where places overlap, the one that has most in
common with its template counts, so a licence isn't taken for another that is a part of it.

A similarity of at least t needs sets whose sizes differ by a factor of
at most (2 - t) / t, which leaves few templates to compare, and a part that shares too few
bigrams with all templates together is not compared at all.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from framewise.llm.shingles import PLAIN, joined, text_chunks, word_hashes

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
        "and/or other materials provided with the distribution. ")
_NO_ENDORSEMENT = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
                   "without specific prior written permission.")


def creative_commons() -> Iterator[tuple[str, str]]:
    """The short and the long notice of each Creative Commons licence, so that none is taken for one with other terms or of another version."""
    for version, scope, no_changes in (("4.0", "International", "NoDerivatives"), ("3.0", "Unported", "NoDerivs"), ("2.5", "Generic", "NoDerivs"), ("2.0", "Generic", "NoDerivs")):
        for terms, names in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", f"-{no_changes}"), ("BY-NC", "-NonCommercial"), ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", f"-NonCommercial-{no_changes}")):
            yield f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}."
            yield f"CC-{terms}-{version}", f"This work is licensed under a Creative Commons Attribution{names} {version} {scope} License."


#: Usual notices and texts of common licences, as (SPDX identifier, text).
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
                   "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either "
                "version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
                 "version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either "
                 "version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
                 "version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", _BSD + _NO_ENDORSEMENT),
    ("BSD-3-Clause", _NO_ENDORSEMENT),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies."),
    *creative_commons(),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
)


def bigrams(text: str) -> np.ndarray:
    data = PLAIN[np.frombuffer(text.encode(), dtype=np.uint8)]
    words, _ = word_hashes(data, np.array([0, len(data)]))
    return np.unique(joined(words, 2)) if len(words) > 1 else words


def parts_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, where each text's words begin, and (text, first word, end word) of all lines, paragraphs and whole texts with two words or more."""
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.unique(np.concatenate([bounds, breaks]))
    words, at = word_hashes(data, edges)
    begin, end = at[:-1], at[1:]
    text = np.searchsorted(bounds, edges[:-1], side="right") - 1
    full = end > begin
    first = full & np.concatenate(([True], ~full[:-1] | (text[1:] != text[:-1])))[:len(full)]
    last = full & np.concatenate((~full[1:] | (text[1:] != text[:-1]), [True]))[:len(full)]
    whole = np.searchsorted(edges, bounds)
    spans = np.unique(np.concatenate([
        np.stack([text, begin, end], axis=1), np.stack([text[first], begin[first], end[last]], axis=1),
        np.stack([np.arange(len(bounds) - 1), at[whole[:-1]], at[whole[1:]]], axis=1)]), axis=0)
    spans = spans[spans[:, 2] - spans[:, 1] > 1]
    return words, at[whole], *spans.T


def likely_windows(places: np.ndarray, text_at: np.ndarray, length: int, least: float) -> Iterator[tuple[int, int]]:
    """(first word, end word) of the fullest runs of ``length`` words with ``least`` or more of the bigrams that begin at ``places``."""
    stop = text_at[np.searchsorted(text_at, places, side="right")] if len(places) else places
    places, stop = places[places + 1 < stop], stop[places + 1 < stop]
    end = np.minimum(places + length, stop)
    count = np.searchsorted(places, end - 1) - np.arange(len(places))
    full = np.flatnonzero(count >= least)
    while len(full):
        near = int(np.searchsorted(places[full], places[full[0]] + length))
        best = full[np.argmax(count[full[:near]])]
        yield int(places[best]), int(end[best])
        full = full[near:]


def apart(matches: list[tuple]) -> list[tuple]:
    """Of matches (shared bigrams, similarity, -template, first word, end word), those that overlap no better one."""
    kept: list[tuple[int, int]] = []
    out = []
    for match in sorted(matches, key=lambda m: (-m[0], -m[1], -m[2], m[3], m[4])):
        i = bisect_left(kept, match[3:])
        if (i == 0 or kept[i - 1][1] <= match[3]) and (i == len(kept) or kept[i][0] >= match[4]):
            insort(kept, match[3:])
            out.append(match)
    return out


def licensed(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, *, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """(id, license, similarity, first_word, n_words): the best place of each licence in each document that has one.

    Every place in the text is given its most similar template, the first of equals, if the
    similarity is ``least`` or more. Null and empty texts have none; repeated rows each give
    their own result, other columns are ignored, and no rows give none.
    """
    known = sorted(((bigrams(text), i) for i, (_, text) in enumerate(templates)), key=lambda t: (len(t[0]), t[1]))
    sizes, every = [len(b) for b, _ in known], np.unique(np.concatenate([b for b, _ in known]))
    lengths = [len(text.encode().translate(PLAIN.tobytes()).split()) for _, text in templates]
    ratio = (2 - least) / least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(1 << 16, dtype=bool)
        marked[every >> np.uint64(48)] = True
        for batch in batches:
            best: dict[tuple[int, str], tuple[float, int, int]] = {}
            for first, _, data, bounds in text_chunks(batch.column(1)):
                words, text_at, text, begin, end = parts_of(PLAIN[data], bounds)
                if not len(words) > 1:
                    continue
                pairs = joined(words, 2)
                at = np.flatnonzero(marked[pairs >> np.uint64(48)])
                at = at[np.isin(pairs[at], every)]
                hits = np.zeros(len(words) + 1, dtype=np.int64)
                hits[at + 1] = 1
                hits = np.cumsum(hits)
                found: dict[int, list[tuple]] = {}
                # the similarity needs at least as many common bigrams as the smallest template has, divided by the ratio
                for i in np.flatnonzero(hits[end - 1] - hits[begin] >= (sizes[0] / ratio)).tolist():
                    own = np.unique(pairs[begin[i]:end[i] - 1])
                    chosen = (0.0, 0, 0)
                    for other, k in known[bisect_left(sizes, len(own) / ratio):bisect_right(sizes, len(own) * ratio)]:
                        shared = len(np.intersect1d(own, other, assume_unique=True))
                        chosen = max(chosen, (2 * shared / (len(own) + len(other)), -k, shared))
                    if chosen[0] >= least:
                        found.setdefault(int(text[i]), []).append((chosen[2], chosen[0], chosen[1], int(begin[i]), int(end[i])))
                for other, k in known:
                    for start, stop in likely_windows(at[np.isin(pairs[at], other)], text_at, lengths[k], len(other) / ratio):
                        own = np.unique(pairs[start:stop - 1])
                        shared = len(np.intersect1d(own, other, assume_unique=True))
                        if (value := 2 * shared / (len(own) + len(other))) >= least:
                            found.setdefault(int(np.searchsorted(text_at, start, side="right")) - 1, []).append((shared, value, -k, start, stop))
                for i, matches in found.items():
                    for _, value, k, start, stop in sorted(apart(matches), key=lambda m: m[3]):
                        key = (first + i, templates[-k][0])
                        if value > best.get(key, (0.0,))[0]:
                            best[key] = value, start - int(text_at[i]), stop - start
            rows = sorted(best)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.string()), pa.array([best[r][0] for r in rows], pa.float64()),
                 pa.array([best[r][1] for r in rows], pa.int64()), pa.array([best[r][2] for r in rows], pa.int64())], names=names)

    names = [id_col, "license", "similarity", "first_word", "n_words"]
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, license string, similarity double, first_word long, n_words long")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document names or carries."""
    return licensed(spark.read.parquet(f"{folder}/documents.parquet"))
