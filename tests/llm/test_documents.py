"""Document operators against brute-force versions on small tables.

The texts are made up for the tests. ``ODD`` holds what real tables hold too:
nulls, empty texts, repeated rows, ties and columns named like an operator's own.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barsmith.llm import language, licences, mixing, near_duplicates, quality_rules, repeats, sharding

SCHEMA = "doc_id long, text string, lang string, source string, size string, fp string, copies string, spans string"
ODD = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \n\t", "en", "a"),
    (4, "one two", "en", "b"),
    (4, "one two", "en", "b"),
    (5, "één twee drie vier", "nl", "é"),
    (6, "12 34 !?", None, "b"),
    (None, "without a name but with words", "en", None),
]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA)


def random_texts(n, seed=3, words=("ba", "bo", "be", "lu", "la", "li")):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(words, k=2)) for _ in range(rng.randint(3, 60))) for _ in range(n)]


@pytest.fixture(params=["odd", "empty"])
def odd_rows(request):
    return ODD if request.param == "odd" else []


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    letters = {"aa": "abcde", "bb": "defgh", "cc": "xyzéü"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang, None) for i, lang in enumerate(rng.choices(list(letters), k=300))]
    profiles = language.learn_profiles(table(spark, rows[:200]))
    assert profiles.languages == ["aa", "bb", "cc"]
    assert all(profiles.predict(text)[0] == lang for _, text, lang, _ in rows[200:])


def plain_ranking(*texts):
    """N-grams of texts, most frequent first."""
    counts = Counter()
    for text in texts:
        letters = f" {' '.join(re.findall('[^\\W\\d_]+', text.lower()))} "
        for n in (1, 2, 3):
            grams = [letters[i : i + n] for i in range(len(letters) - n + 1)]
            counts.update(g for g in grams if (n == 2 or g[n // 2] != " "))
    return sorted(counts, key=lambda g: (-counts[g], len(g), g))[: language.PROFILE_SIZE]


def test_language_distance_by_counting_places(spark):
    rng, far = random.Random(4), language.PROFILE_SIZE
    words = {"aa": ["ab", "bacé", "cab", "dba"], "bb": ["abd", "dé", "cab", "eb"], "cc": ["ßa", "ab", "x"]}
    rows = [(i, "; ".join(rng.choices(words[lang], k=rng.randint(1, 30))), lang, None) for i, lang in enumerate(rng.choices(list(words), k=90))]
    profiles = language.learn_profiles(table(spark, rows))
    learned = {lang: plain_ranking(*(t for _, t, known, _ in rows if known == lang)) for lang in words}
    for text in [*(t for _, t, _, _ in rows[:40]), "Cab 7 DBA", "x", "unheard of", "ab " * 500 + " ".join(random_texts(30))]:
        own = plain_ranking(text)
        distance = {lang: sum(abs(ranks.index(g) - i) if g in ranks else far for i, g in enumerate(own)) for lang, ranks in learned.items()}
        nearest = min(distance, key=lambda lang: (distance[lang], lang))
        assert profiles.predict(text) == (nearest, pytest.approx(1 - distance[nearest] / far / len(own)))


def test_language_of_odd_texts(spark, odd_rows):
    docs = table(spark, odd_rows)
    profiles = language.learn_profiles(docs)
    got = docs.select("text", language.predicted_language(profiles, F.col("text")).alias("p")).collect()
    assert len(got) == len(odd_rows)
    for text, (lang, score) in got:
        assert (lang == "und") == (not any(c.isalpha() for c in text or "")) and 0 <= score <= 1


def test_long_text_counts_like_its_parts(monkeypatch):
    text = " ".join(random_texts(40))
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "BLOCK", 100)
    assert all(np.array_equal(a, b) for a, b in zip(whole, language.ngram_counts(text)))


def plain_simhash(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_simhash(r[1]) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            root[i] = min(root[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3)
            root[i] = root[root[i]]
    names = {}
    for r, g in zip(rows, root):
        names.setdefault(g, []).append(r[0])
    smallest = {g: min((k for k in keys if k is not None), default=None) for g, keys in names.items()}
    return Counter((r[0], p, smallest[g]) for r, p, g in zip(rows, prints, root))


def test_near_duplicate_groups(spark):
    texts = random_texts(60, words=("ab", "cd", "ef", "gh", "ij", "kl", "mn"))
    texts += [t + " more" for t in texts[:25]] + texts[:10]
    rows = [(100 + i, t, None, None) for i, t in enumerate(texts)] + ODD
    got = Counter((r["doc_id"], r["fp"] % 2**64, r["component_id"]) for r in near_duplicates.near_duplicate_groups(table(spark, rows)).collect())
    assert got == plain_groups(rows)
    kept = near_duplicates.one_of_each_group(table(spark, rows))
    groups = {g for _, _, g in got}
    assert kept.columns == table(spark, rows).columns and sorted(map(str, (r["doc_id"] for r in kept.collect()))) == sorted(map(str, groups))


def test_no_documents_have_no_near_duplicates(spark):
    assert near_duplicates.near_duplicate_groups(table(spark, [])).count() == 0
    assert near_duplicates.one_of_each_group(table(spark, [])).count() == 0


@pytest.mark.parametrize("leaf", [10, 200])
def test_trees_find_every_pair(leaf):
    """Close fingerprints meet in a shard however deep the tree is."""
    rng = np.random.default_rng(0)
    points = rng.integers(0, 2**64, 3_000, dtype=np.uint64)
    near = points[:1_000] ^ (np.uint64(1) << rng.integers(0, 64, 1_000).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 1_000).astype(np.uint64))
    points = np.unique(np.concatenate((points, near)))
    pairs = {(a, b) for a in range(len(points)) for b in np.flatnonzero(np.bitwise_count(points ^ points[a]) <= 3) if a < b}
    met = set()
    for side in (0, 32):
        half = (points >> np.uint64(side)).astype(np.uint32)
        for _, home, guests in near_duplicates.route(half, near_duplicates.build_tree(half, leaf, 1), 1):
            at = np.concatenate((home, guests)).astype(int)
            root = near_duplicates.linked_sets(points[at], len(home), 3)
            met |= {(min(at[i], at[j]), max(at[i], at[j])) for i, j in enumerate(root) if i != j}
    linked = np.arange(len(points))
    for _ in range(20):
        for a, b in met:
            linked[a] = linked[b] = min(linked[a], linked[b])
    assert all(linked[a] == linked[b] for a, b in pairs)


def test_smallest_cuts_are_smallest():
    rng = random.Random(5)
    for _ in range(50):
        sizes, shards = np.array([rng.randint(0, 30) for _ in range(rng.randint(1, 9))]), rng.randint(1, 4)
        cuts = [0, *sharding.smallest_cuts(sizes, shards)]
        largest = max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:]))
        best = {0: 0}  # smallest possible maximum for the first i groups
        for _ in range(shards):
            best = {i: min(max(m, sizes[j:i].sum()) for j, m in best.items() if j <= i) for i in range(len(sizes) + 1)}
        assert cuts[-1] == len(sizes) and largest == best[len(sizes)]


@pytest.mark.parametrize("share", [0.1, 1 / 3])
@pytest.mark.parametrize("place", [0, 777, 1999])
def test_one_large_group_leaves_no_shard_empty(share, place):
    sizes = np.random.default_rng(1).integers(50, 150, 2_000)
    sizes[place] = sizes.sum() * share / (1 - share)
    cuts = [0, *sharding.smallest_cuts(sizes, 16)]
    filled = [sizes[a:b].sum() for a, b in zip(cuts, cuts[1:])]
    assert max(filled) == sizes[place] and min(filled) > 0.8 * (sizes.sum() - sizes[place]) / 15


def test_shards(spark, odd_rows):
    rows = odd_rows and [*odd_rows, *((i, t, None, None) for i, t in enumerate(random_texts(300) + ["copy"] * 40))]
    got = sharding.shard_documents(table(spark, rows), shards=4).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter((k, len((t or "").encode()) + 1, None if t is None else zlib.crc32(t.encode())) for k, t, *_ in rows)
    by_shard = {}
    for r in got:
        by_shard.setdefault(r["shard"], []).append(r)
    for members in by_shard.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
    assert all(len({r["shard"] for r in got if r["text_crc32"] == c}) == 1 for c in {r["text_crc32"] for r in got})
    if rows:
        sizes = [sum(r["size"] for r in by_shard.get(s, [])) for s in range(4)]
        assert max(sizes) <= sum(sizes) / 4 + max(len((t or "").encode()) + 1 for _, t, *_ in rows) + 200


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BLOCK", 100)
    rng = random.Random(2)
    rows = [(i, t, None, rng.choice(["a", "a", "a", "a", "b", "c", None])) for i, t in enumerate(random_texts(1_500))]
    docs = table(spark, rows)
    got = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    weights, total, capped = dict(zip(["a", "b", "c", None], [3, 1, 2, 3])), 1.5 * sum(sizes.values()), set()
    while True:  # share by weight, stop at twice the size, share the rest again
        rest = total - sum(2 * sizes[s] for s in capped)
        share = {s: 2 * sizes[s] if s in capped else rest * w / sum(weights[o] for o in weights if o not in capped) for s, w in weights.items()}
        above = {s for s in share if share[s] > 2 * sizes[s] * (1 + 1e-12)}
        if not above:
            break
        capped |= above
    source_of, taken = {r[0]: r[3] for r in rows}, Counter()
    for r in got:
        assert r["target"] == pytest.approx(share[source_of[r["doc_id"]]]) and r["copies"] in (0, 1, 2)
        taken[source_of[r["doc_id"]]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - share[s]) <= 130 for s in share)
    assert sum(taken.values()) <= total
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mixing.mixed_documents(docs).count() == sum(r["copies"] for r in got)


@pytest.mark.parametrize("rows_per_block", [40, 10_000])
def test_mix_serves_documents_in_order_of_finish_times(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(mixing, "ROWS_PER_BLOCK", rows_per_block)
    rng = random.Random(8)
    rows = [(i, t, None, rng.choice("aaaaabbc")) for i, t in enumerate(random_texts(400))]
    got, source_of = mixing.mix_sources(table(spark, rows)).collect(), {r[0]: r[3] for r in rows}
    upto, copies = Counter(), []
    for r in sorted(got, key=lambda r: r["place"]):
        source = source_of[r["doc_id"]]
        upto[source] += r["size"]
        copies += [((upto[source] + again * r["source_size"]) / r["target"], r["place"], again, r["doc_id"], r["size"]) for again in (0, 1)]
    left, served = 1.5 * sum(r["size"] for r in got), Counter()
    for *_, doc_id, size in sorted(copies):
        left -= size
        if left < 0:
            break
        served[doc_id] += 1
    assert {r["doc_id"]: r["copies"] for r in got} == {r[0]: served[r[0]] for r in rows}


def test_mix_of_odd_rows(spark, odd_rows):
    got = mixing.mix_sources(table(spark, odd_rows)).collect()
    assert sorted(r["size"] for r in got) == sorted(len((r[1] or "").encode().split()) for r in odd_rows)
    assert set(mixing.mixed_documents(table(spark, odd_rows)).columns) == set(table(spark, odd_rows).columns)


def plain_repeat_words(words):
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)})


def test_base_counts():
    text = "a b c d e f\na b c d e\n \n#x é$\na b c d e\n"
    words = text.split()
    assert quality_rules.base_counts(text.encode()) == (18, len("".join(words)), 2, 1, plain_repeat_words(words))
    assert quality_rules.base_counts(None) == quality_rules.base_counts(b" \n") == (0, 0, 0, 0, 0)
    for text in random_texts(50, words=("a", "b")):
        assert quality_rules.base_counts(text.encode())[4] == plain_repeat_words(text.split())


def test_cutoff_is_proven_safe():
    assert quality_rules.at_most_probability(10, 2, 0.3) == pytest.approx(sum(p * 0.3**i * 0.7 ** (10 - i) for i, p in enumerate((1, 10, 45))))
    assert quality_rules.safe_cutoff(np.array([20, 0, 1]), 0.05, 0.05) is None  # too few to prove anything
    assert quality_rules.safe_cutoff(np.array([0, 990, 5, 0, 5]), 0.05, 0.05) == 1
    assert quality_rules.safe_cutoff(np.array([900, 90, 10]), 0.05, 0.05) == 1


def test_quality_verdicts_keep_good_documents(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(5_000)]
    rows = [(i, " ".join(w + ("###" if i % 4 == 0 else "") for w in rng.sample(words, 30)), "en", None) for i in range(1_200)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(1_200)], "doc_id long, quality int")
    got = {r["doc_id"]: r["kept"] for r in quality_rules.quality_verdicts(table(spark, rows + ODD), labels).collect()}
    assert not any(got[i] for i in range(8, 1_200, 4))
    good = [got[i] for i in range(8, 1_200) if i % 4]
    assert sum(good) >= 0.95 * len(good) and got[6] is False
    assert quality_rules.quality_verdicts(table(spark, []), labels).count() == 0


def test_counts_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(4)
    text = " ".join(rng.choice(["é", "ab", "<x>", "word", "\n"]) for _ in range(3_000)).encode()
    whole = quality_rules.base_counts(text)
    monkeypatch.setattr(quality_rules, "BLOCK", 50)
    assert quality_rules.base_counts(text) == whole


def test_verdicts_follow_cutoffs_found_by_trying_all(spark):
    """Symbols per 100 characters in one stratum, characters per word beyond 200 in another."""
    rng, rows, labels = random.Random(8), [], []
    for i in range(3_000):
        stratum = "ab"[i % 2]
        words = [str(j) + "w" * rng.randrange(3, 6) for j in range(12)]
        if stratum == "a":
            words[0] = "#" * min(int(rng.expovariate(0.4)), 40) + "w"
        else:
            words = [str(j) + "漢" * (250 + i % 97) for j in range(12)]
        rows.append((i, " ".join(words), stratum))
        labels.append((i, 1))
    rows.append((3_000, " ".join(str(j) + "漢" * 5_000 for j in range(12)), "b"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}

    def steps(r):
        shares = (r.n_symbols * 100 / r.word_chars, r.n_dup_lines * 100 / r.n_words, r.n_repeat_words * 100 / r.n_words, r.word_chars / r.n_words)
        return [math.ceil(x * 10) if x <= 200 else 2_000 + math.ceil(math.log(x / 200, 1.01)) for x in shares]

    allowed, error = quality_rules.FALSE_REJECTION / 4, quality_rules.ERROR / 8
    for first in (0, 1):
        good, cutoffs = [steps(found[i]) for i in range(first, 3_000, 2)], []
        for values in zip(*good):
            best = math.inf
            for cutoff in sorted(set(values), reverse=True):
                above = sum(v > cutoff for v in values)
                chance = sum(math.comb(1_500, k) * allowed**k * (1 - allowed) ** (1_500 - k) for k in range(above + 1))
                if above > allowed * 1_500 or chance > error:
                    break
                best = cutoff
            cutoffs.append(best)
        verdicts = [found[i].kept for i in range(first, 3_000, 2)]
        assert verdicts == [all(v <= c for v, c in zip(row, cutoffs)) for row in good]
        assert sum(verdicts) >= 0.95 * 1_500
    assert not found[3_000].kept


def test_licences():
    notice = "Some text\nReleased under the MIT License.\nmore text"
    bsd = """Copyright (c) 2020 Someone. Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
    assert [f["licence"] for f in licences.find_licences(notice)] == ["MIT"]
    assert [(f["licence"], f["sentences"]) for f in licences.find_licences(bsd)] == [("BSD-2-Clause", 3)]
    assert [f["licence"] for f in licences.find_licences(bsd + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.")] == ["BSD-3-Clause"]
    assert licences.find_licences(None) == licences.find_licences("") == licences.find_licences("A licence is mentioned here.") == []
    assert all(any(cue in sentence for cue in licences.CUES) for sentence in licences.SENTENCES.values())
    assert all(name in licences.SENTENCES for sequences in licences.RULES.values() for sequence in sequences for name in sequence)


GPL = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{1} either version {2} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."


@pytest.mark.parametrize(
    "text, licence, sentences",
    [(GPL.format(":", ",", 3), "GPL-3.0-or-later", 3), (GPL.format(";", ";", 2), "GPL-2.0-or-later", 4), (BSD.format("the copyright holder"), "BSD-3-Clause", 4), (BSD.format("Example Inc."), "BSD-3-Clause", 4), (APACHE, "Apache-2.0", 3), (MIT, "MIT", 3), (ISC, "ISC", 1)],
)
def test_original_notices(text, licence, sentences):
    assert licences.find_licences(text) == [{"licence": licence, "sentences": sentences, "first_sentence": 0}]


@pytest.mark.parametrize(
    "text, licence",
    [
        ("This project is released under the MIT License.", "MIT"),
        ("License: MIT", "MIT"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
        ("Example is distributed under the terms of the Apache License 2.0.", "Apache-2.0"),
        ("The code is available under the 3-clause BSD license.", "BSD-3-Clause"),
        ("The code is available under the BSD 2-Clause License.", "BSD-2-Clause"),
        ("This tool is licensed under the GPLv3+.", "GPL-3.0-or-later"),
        ("This work is licensed under the GNU General Public License version 3.", "GPL-3.0-only"),
        ("Licensed under the GNU GPL v2.", "GPL-2.0-only"),
        ("All pictures are shared under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("Released under the ISC license.", "ISC"),
        ("This project is not released under the MIT License.", None),
        ("It isn't licensed under the MIT License.", None),
        ("Released under ISC.", "ISC"),
        ("This project is distributed under the terms of the MIT.", "MIT"),
        ("SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1-or-later"),
        ("Licensed under the GNU Lesser General Public License v3.0.", "LGPL-3.0-only"),
        ("Licensed under the GNU Affero General Public License, version 3 or any later version.", "AGPL-3.0-or-later"),
        ("This file is available under the Mozilla Public License, v. 2.0.", "MPL-2.0"),
    ],
)
def test_short_notices(text, licence):
    assert [f["licence"] for f in licences.find_licences(text)] == ([licence] if licence else [])


def test_a_choice_of_licences_names_both():
    for text in ("SPDX-License-Identifier: MIT OR Apache-2.0", "Licensed under either the MIT license or the Apache License, Version 2.0."):
        assert [f["licence"] for f in licences.find_licences(text)] == ["MIT", "Apache-2.0"]


def test_every_notice_passes_the_quick_look():
    names = ["mit", "apache 2.0", "isc", "bsd 3-clause", "bsd 2-clause", "gpl v3", "lgpl 2.1", "mpl 2.0", "cc by 4.0"]
    verbs = ["licensed", "released", "distributed", "available", "published", "provided", "shared", "offered"]
    for name in names:
        for notice in [f"license: {name}", f"spdx-license-identifier: {name}", *(f"{verb} under {name}" for verb in verbs)]:
            assert len(licences.find_licences(notice)) == 1, notice


def test_licence_rows(spark, odd_rows):
    rows = [*odd_rows, (9, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.", None, None)]
    assert [(r["doc_id"], r["licence"]) for r in licences.scan_licences(table(spark, rows)).collect()] == [(9, "CC-BY-NC-4.0"), (9, "Apache-2.0")]


@pytest.mark.parametrize("length, letters", [(8, "ab"), (40, "abcdefgé"), (400, "abcdefgh é")])
def test_repeats_against_every_string(spark, length, letters):
    rng = random.Random(length)
    fresh = lambda n: "".join(rng.choices(letters, k=n))
    shared = [fresh(rng.randint(length // 2, 3 * length)) for _ in range(10)]
    texts = ["".join(rng.choice(shared)[rng.randint(0, length // 3) :] if rng.random() < 0.5 else fresh(rng.randint(1, length)) for _ in range(rng.randint(0, 5))) for _ in range(40)]
    rows = [(100 + i, t, None, None) for i, t in enumerate([*texts, *texts[:4], "a" * 3 * length, "xyz" * length])] + ODD
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    want = Counter()
    for row, text in zip(rows, data):
        gone = {j for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for j in range(i, i + length)}
        kept = bytes(b for j, b in enumerate(text) if j not in gone)
        want[row[0], len(text), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(kept).hexdigest()] += 1
    got = repeats.remove_repeats(table(spark, rows), length=length).select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256))
    assert Counter(map(tuple, got.collect())) == want


def test_repeats_in_segments(monkeypatch):
    """Strings at the seams of a long text's segments are compared like any others."""
    text = "".join(random.Random(1).choices("abcdef", k=3_000)).encode()
    starts = lambda: {(s + f, s + t) for s, piece in repeats._segments(text, 40) for f, t, *_ in zip(*repeats.blocks_of(piece, 40))}
    for size in (1 << 18, 97):
        monkeypatch.setattr(repeats, "SEGMENT", size)
        assert sorted(i for first, last in starts() for i in range(first, last + 1)) == list(range(len(text) - 39))


def test_nothing_to_remove(spark):
    assert repeats.remove_repeats(table(spark, [])).count() == 0
