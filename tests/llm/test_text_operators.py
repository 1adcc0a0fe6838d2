"""Text operators against plain versions over small made-up documents."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from kiln.llm import (byte_bpe, content_sort, jaccard_join, license_scan, packing, quality_rules,
                      repeated_phrases, token_files)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 60)])
def test_similar_documents_are_those_that_links_reach(documents, odd_texts, size, percent):
    sets = []
    for text in odd_texts:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = jaccard_join.similar_documents(documents(odd_texts), size, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [
        (i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_content_sort_keeps_the_smallest_id(documents, odd_texts):
    groups = defaultdict(list)
    for i, text in enumerate(odd_texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = sorted((i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest())
                      for t, g in groups.items() for i in g)
    assert sorted(map(tuple, content_sort.exact_copies(documents(odd_texts)).collect())) == expected


def test_a_group_of_copies_may_span_partitions(documents):
    found = content_sort.exact_copies(documents(["same  text", "same text"] * 400 + ["other"])).collect()
    assert {(r.keep_id, r.group_size) for r in found if r.doc_id < 800} == {(0, 800)}
    assert sorted(r.doc_id for r in found if r.kept) == [0, 800]


def test_repeated_passages_are_cut_from_later_documents(documents, odd_texts):
    first, expected = {}, []
    for i, text in enumerate(odd_texts):
        words = words_of(text)
        for a in range(len(words) - 12):
            first.setdefault(tuple(words[a:a + 13]), i)
    for i, text in enumerate(odd_texts):
        words = words_of(text)
        gone = {a + k for a in range(len(words) - 12) if first[tuple(words[a:a + 13])] < i for k in range(13)}
        expected.append((i, len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]))
    found = repeated_phrases.strip_repeats(documents(odd_texts))
    assert found.columns[:6] == ["doc_id", "text", "lang", "source", "n_chars", "id"]
    assert sorted((r.doc_id, r.n_words, r.n_removed, words_of(r.text)) for r in found.collect()) == expected


def test_a_passage_of_many_documents_stays_in_the_first_one_only(documents):
    common = " ".join(f"common{k}" for k in range(14))
    texts = [" ".join(f"own{i}x{k}" for k in range(30)) + (f" {common}" if i % 3 == 1 else "") for i in range(300)]
    found = {r.doc_id: r.n_removed for r in repeated_phrases.strip_repeats(documents(texts)).collect()}
    assert found == {i: 14 if i % 3 == 1 and i > 1 else 0 for i in range(300)}


def test_measures_and_frequent_lines(documents, odd_texts):
    found = {r.doc_id: r for r in quality_rules.judge_documents(documents(odd_texts)).collect()}
    for i, text in enumerate(odd_texts):
        words, lines = words_of(text), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {a + k for a, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_lines_of_a_host_are_removed_and_depleted_documents_rejected(documents):
    body = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(40)]
    menu = " ".join(f"menu{k}" for k in range(30))
    texts = [f"{menu}\n{b}" for b in body] + [menu + "\n" + " ".join(f"m{k}" for k in range(25))]
    docs = documents(texts)
    assert [r.doc_id for r in quality_rules.judge_documents(docs).where("not kept").collect()] == [40]
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == dict(enumerate(body))


def test_licence_phrases_and_edited_notices(documents):
    texts = ["x CC-BY y all rights reserved. All Rights Reserved", "nothing here", None, "",
             "Intro. Licensed under the well known Apache License, Version 2.0 today"]
    rows = {r.doc_id: r for r in license_scan.scan_licences(documents(texts)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (3, 1, 7, "cc-by,reserved")
    assert [(rows[i].n_base, rows[i].first_word, rows[i].labels, rows[i].score) for i in (1, 2, 3)] == [(0, None, "", 0.0)] * 3
    assert (rows[4].labels, rows[4].score) == ("apache-2.0", 1.0)
    full = license_scan.scan_licences(documents(["a. Licensed under the Apache License, Version 2.0"])).first()
    assert (full.labels, full.score) == ("apache-2.0", 1.0)


def test_one_changed_word_keeps_a_notice_unless_it_names_another_licence(documents):
    labels = {
        "Licensed under the Apache Software License, Version 2.0": "apache-2.0",
        "Licensed under Apache License, Version 2.0": "apache-2.0",
        "Licensed under the Apache License 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "",
        "Released under the BSD License": "",
        "Released under the terms of the MIT License": "mit",
        "licensed under the GNU General Public License, v3": "gpl,gpl-3.0",
        "licensed under the GNU General Public License, version 2": "gpl",
        "Licensed under CC BY-NC-SA 4.0": "cc-by",
        "Licensed under the CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
    }
    rows = license_scan.scan_licences(documents(list(labels))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(labels.values())


def test_bins_hold_no_conflict_and_every_byte(documents, odd_texts):
    docs = documents(odd_texts, sources=[f"s{i % 5}" if i % 7 else None for i in range(len(odd_texts))])
    rows = packing.pack_documents(docs, capacity=1000).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    covered, bins = defaultdict(int), defaultdict(list)
    for r in rows:
        covered[r.doc_id] += r.length
        if r.bin_id is not None:
            bins[r.bin_id].append(r)
    assert covered == {i: len((t or "").encode()) for i, t in enumerate(odd_texts)}
    for held in bins.values():
        sources = [source[r.doc_id] for r in held if source[r.doc_id]]
        assert sum(r.length for r in held) <= 1000 and len(sources) == len(set(sources))


def test_byte_bpe_equals_the_library_and_decodes(documents, odd_texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.encode_texts(documents(odd_texts), path).collect():
        text = odd_texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_higher_order_fold_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    words = spark.createDataFrame([(w,) for w in ("hello", " étendue", "a", "", None)], "w string")
    encoder = byte_bpe.Encoder(ranks)
    for r in words.select("w", byte_bpe.fold_words(words.w, ranks).alias("ids")).collect():
        assert r.ids == (None if r.w is None else np.frombuffer(encoder.encode(r.w), "<u4").tolist())


def test_token_files_give_back_every_document(documents, odd_texts, out_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    found = token_files.write_token_files(documents(odd_texts), out_dir, path, sequence_length=64).collect()
    for r, text in zip(sorted(found, key=lambda r: r.doc_id), odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_tables_give_empty_results(documents, out_dir):
    docs = documents(["x"]).where("false")
    path = os.environ["TOKENIZER_DIR"]
    for found in (jaccard_join.similar_documents(docs), content_sort.exact_copies(docs),
                  repeated_phrases.strip_repeats(docs), quality_rules.judge_documents(docs),
                  license_scan.scan_licences(docs), packing.pack_documents(docs),
                  byte_bpe.encode_texts(docs, os.path.join(path, "byte_bpe_multi_50k.tiktoken")),
                  token_files.write_token_files(docs, out_dir, os.path.join(path, "word_bpe_49k.json"))):
        assert found.count() == 0


def test_each_piece_goes_into_the_tightest_bin_without_conflict():
    import random

    rng = random.Random(1)
    capacity, n = 100, 600
    lengths = [rng.randint(1, capacity) for _ in range(n)]
    sources = [rng.choice([None, *range(12)]) for _ in range(n)]
    groups = [rng.choice([None, *range(60)]) for _ in range(n)]
    room, held = {}, defaultdict(list)
    bins = packing.pack_block(lengths, sources, groups, capacity)
    for i in sorted(range(n), key=lambda i: (-lengths[i], i)):
        def fits(b, i=i):
            return room[b] >= lengths[i] and not any(
                sources[i] is not None and sources[i] == sources[j] or groups[i] is not None and groups[i] == groups[j] for j in held[b])

        tightest = min((room[b] for b in room if fits(b)), default=None)
        assert (bins[i] in room and fits(bins[i]) and room[bins[i]] == tightest) if tightest is not None else bins[i] not in room
        room[bins[i]] = room.get(bins[i], capacity) - lengths[i]
        held[bins[i]].append(i)


def test_licence_phrases_are_counted_wherever_they_stand(documents):
    import random

    rng = random.Random(5)
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    words = sorted({w for p in phrases for w in p} | {"x", "é", "7"})
    texts = ["".join(rng.choice(words).upper() + rng.choice([" ", "-", ".\n", "\x7f"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    for r in license_scan.scan_licences(documents(texts)).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        places = [(i, label) for p, label in phrases.items() for i in range(len(found)) if tuple(found[i:i + len(p)]) == p]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(found), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
            ",".join(sorted({label for _, label in places})))
