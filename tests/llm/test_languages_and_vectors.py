"""Language identification, whitening and turn repair against plain versions over small made-up rows."""

import hashlib
import heapq
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kiln.llm import language_id, turn_repair, whitening


def plain_ngrams(text):
    """N-grams of one to three characters; ``_`` is an edge of a word."""
    words = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "").split()
    return Counter(w[i:i + n] for word in words for w in [f"_{word}_"] for n in (1, 2, 3)
                   for i in range(len(w) - n + 1) if w[i:i + n] != "_")


def as_text(gram):
    return "".join({0: "_", 1: ""}.get(c, chr(c)) for c in (gram >> 42, gram >> 21 & 0x1FFFFF, gram & 0x1FFFFF))


def test_ngrams_are_those_of_each_text(odd_texts):
    texts = odd_texts + ["Éa b", "a", "1 2", "ß-ß", "中文 文", "x\x00y", "\U00020000a"]
    found = defaultdict(dict)
    for owner, gram, n in zip(*language_id.ngrams(pa.array(texts))):
        found[int(owner)][as_text(int(gram))] = int(n)
    for i, text in enumerate(texts):
        assert found[i] == plain_ngrams(text)


def test_languages_are_learned_and_found_again(spark):
    rng = random.Random(4)  # made-up languages: words over letters of their own, some shared
    letters = {"aa": "abcdefg", "bb": "efghijk", "cc": "абвгд"}

    def text(lang, n):
        return " ".join("".join(rng.choices(letters[lang], weights=range(len(letters[lang]), 0, -1), k=4)) for _ in range(n))

    rows = [(i, lang, text(lang, 30), "x") for i, lang in enumerate(list(letters) * 40)]
    odd = [(900, None, text("aa", 30), "x"), (901, "bb", None, "x"), (902, "cc", "12 !", "x"), (903, "aa", "", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string, score string")
    profiles = language_id.learn_profiles(docs.where("doc_id % 2 = 0").drop("score"), size=50)
    counts = Counter()
    for i, lang, words, _ in rows:
        if i % 2 == 0 and lang == "aa":
            counts += plain_ngrams(words)
    learned = sorted((r.place, as_text(r.gram)) for r in profiles.where("lang = 'aa'").collect())
    assert [counts[g] for _, g in learned] == sorted(counts.values(), reverse=True)[:50]
    found = {r.doc_id: r for r in language_id.identify(docs.drop("score"), profiles, size=50).collect()}
    assert np.mean([found[i].lang_pred == lang for i, lang, _, _ in rows if i % 2]) > 0.95
    assert found[900].lang_pred == "aa" and 0 < found[900].score <= 1
    assert [(found[i].lang_pred, found[i].score) for i in (901, 902, 903)] == [("und", 0.0)] * 3
    assert language_id.identify(docs.drop("score").where("false"), profiles).count() == 0
    nothing = language_id.learn_profiles(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify(docs.drop("score"), nothing).collect()} == {"und"}


@pytest.mark.parametrize("reach", [3, 1000, 1 << 30, 1 << 62])
def test_bit_planes_give_exact_products(reach):
    rng = np.random.default_rng(reach % 97)
    x = rng.integers(-reach, reach, (130, 5))
    x[:, 2] = 7
    sums, products = whitening.scatter(x)
    exact = x.astype(object)
    assert sums.tolist() == exact.sum(axis=0).tolist()
    assert products.tolist() == (exact.T @ exact).tolist()


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(i, x[0].tolist(), 0) for i in range(300, 420)]
    bad = [(500, None, 0), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (502, [float("inf")] * 6, 0), (503, [float("nan")] * 6, 0)]
    vectors = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, n int").repartition(5)
    found = whitening.whiten(vectors, components=3).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(x * 256).astype(int)
    values, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    wanted = (whole - whole.mean(axis=0)) @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
    got = found.whitened.to_numpy().reshape(-1, 3)
    assert len(got) == 420 and np.allclose(np.abs(got[:300]), np.abs(wanted)) and np.allclose(got[300:], got[0])
    assert np.allclose(np.cov(got[:300].T, bias=True), np.eye(3)) and found.identity_error.max() < 1e-9
    assert np.allclose(found.explained[:3], values[:-4:-1] / values.sum()) and set(found.n) == {300}
    sums = whole.sum(axis=0)
    assert [int(d) for d in found.deviation[::3]][:300] == [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in whole]


def test_vectors_without_variance_or_entries(spark):
    def rows(data):
        return whitening.whiten(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()

    assert rows([]) == [] and rows([(1, None)]) == [] and rows([(1, []), (2, [])]) == []
    assert {(r.vec_id, r.component, r.whitened, int(r.deviation)) for r in rows([(1, [1.0, 2.0]), (2, [1.0, 2.0])])} == {
        (i, k, None, 0) for i in (1, 2) for k in (1, 2)}
    mixed = rows([(1, [1.0]), (2, [1.0, 0.0]), (3, [0.0, 3.0])])  # a short vector goes on with zeros
    assert {r.n for r in mixed} == {2} and [r.whitened for r in mixed if r.vec_id == 1] == [r.whitened for r in mixed if r.vec_id == 2]
    assert len(rows([(1, [1e300, 1.0]), (2, [-1e300, 2.0]), (3, [0.0, 5.0])])) == 6


SOUND = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def plain_repair(rows):
    """Figures, audit and text of the cheapest repair of (turn, role, text), by trying all edits in order of cost."""
    seen, kinds, counts = set(), [], Counter()
    for _, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen else
                 "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
        counts[fault] += 1
        kinds.append((role[:1], fault))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:]))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
            return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit, digest)
        if (i, last) in done:
            continue
        done.add((i, last))
        for new, name in (("u", "user"), ("a", "assistant")):
            if (last, new) in SOUND:
                heapq.heappush(heap, (cost + 2, audit + "I", i, new, (*out, f"{name}:")))
                if i < len(rows) and kinds[i][1] not in ("blank", "duplicate"):
                    more = 2 + (kinds[i][1] == "truncated")
                    heapq.heappush(heap, (cost + more, audit + "R", i + 1, new, (*out, f"{name}:{rows[i][2]}")))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if (last, kinds[i][0]) in SOUND and kinds[i][1] not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + (kinds[i][1] == "truncated"), audit + "K", i + 1, kinds[i][0],
                                      (*out, f"{rows[i][1]}:{rows[i][2]}")))


def in_order(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_repairs_are_the_cheapest_and_least(spark):
    rng = random.Random(6)  # made-up turns with wrong, unknown and missing values
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["a.", "b!", "c", " ", "", "d? \n", "e", None]
    chats = {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
             for c in [None, *range(300)]}
    turns = spark.createDataFrame([(c, *row, 1) for c, rows in chats.items() for row in rows],
                                  "conv_id long, turn long, role string, text string, place int")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(turns).collect()}
    assert found == {c: plain_repair(in_order(rows)) for c, rows in chats.items()}
    assert turn_repair.repair_report(turns.where("false")).count() == 0


def test_a_conversation_may_span_blocks_and_repeat_a_turn(spark):
    rng = random.Random(9)  # made-up turns
    rows = [(i, rng.choice(["user", "assistant", "tool"]), f"{i}{rng.choice('.x')}") for i in range(2 * turn_repair.BLOCK_TURNS + 50)]
    rows += [(70, "user", "again.")] * 3000
    turns = spark.createDataFrame([(5, *r) for r in rows] + [(4, 0, "user", "q?"), (6, 0, "user", "q?")],
                                  "conv_id long, turn long, role string, text string")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(turns).collect()}
    assert found[5] == plain_repair(in_order(rows))
    assert found[4] == found[6] and found[4][5:7] == (2, "KI")


def test_equal_hashes_of_audits_are_checked():
    root = turn_repair.Trail()
    a = turn_repair.Trail("K", turn_repair.Trail("D", root))
    b = turn_repair.Trail("K", turn_repair.Trail("R", root))
    assert turn_repair.precedes(a, "K", b, "D") and not turn_repair.precedes(b, "D", a, "K")
    b.digest = a.digest
    assert not turn_repair.same(a, b) and turn_repair.precedes(a, "K", b, "D")
