"""URL verdicts and chat repair over small made-up rows."""

import random
import re
from itertools import product

from kiln.llm import chat_format, url_filter


def test_longest_rule_wins_and_labels_block(spark):
    urls = ["http://a.Example.net/en/1?q", "http://example.net/de", "http://net/x", "http://x.net", "no url", None,
            "https://www.casino.test/en/", "http://b.org/fr/2#x", "http://xorg/fr/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.SITE_RULES, ("casino",)).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) for i in range(len(urls))] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"),
        ("net", "/x", "net/", "block"), ("x.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("www.casino.test", "/en/", None, "block"), ("b.org", "/fr/2", "org/fr/", "allow"),
        ("xorg", "/fr/", None, "allow")]
    assert url_filter.judge_urls(pages.where("false"), url_filter.SITE_RULES).count() == 0


def test_block_lists_cover_betting_and_adult_hosts_and_can_be_given(spark, tmp_path):
    # Made-up hosts.
    urls = ["http://m.casino-win.example.com/en/1", "http://Adult-X.example.com/", "http://a.casino/", "http://own-list.test/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    (tmp_path / "list.txt").write_text("# own\n\nOwn-List  # said twice\nown-list\n")

    def listed(**options):
        rows = url_filter.page_verdicts(spark, str(tmp_path), **options).orderBy("page_id").collect()
        assert all((r.verdict == "block") == (r.listed is not None) for r in rows)
        return [r.listed for r in rows]

    assert listed() == ["casino-win.", "adult-x.", "casino.", None]
    assert listed(block_list=str(tmp_path / "list.txt")) == [None, None, None, "own-list."]


def test_equal_keys_are_told_apart_by_the_stored_text(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda raw: len(raw))
    url_filter.DigestArray.write(str(tmp_path / "d"), {"ab": 1, "cd": 2, "efg": 3})
    known = url_filter.DigestArray(str(tmp_path / "d"))
    assert known.find([b"cd", b"xx", b"efg", b"ab", b"toolong"]).tolist() == [2, -1, 3, 1, -1]


def test_repair_is_the_cheapest_of_all_paths():
    rng = random.Random(3)
    for _ in range(100):
        given = [rng.choice(["system", "user", "assistant", "tool", None]) for _ in range(rng.randint(1, 5))]
        costs = []
        for path in product(range(3), repeat=len(given)):
            steps = zip((chat_format.START, *path), path, given)
            costs.append(sum(chat_format.LINKS[a][b][0] + chat_format._rename(g, b) for a, b, g in steps))
        assert min(chat_format.repair(given)[0]) == min(costs)


def test_long_conversations_are_legal_across_blocks(spark):
    rng = random.Random(5)  # made-up turns with wrong, unknown and missing roles
    roles = [rng.choice(["system", "user", "assistant", "bot", None]) for _ in range(3 * chat_format.BLOCK_TURNS)]
    turns = spark.createDataFrame([(1, i, r, "<|user|> t", 0) for i, r in enumerate(roles)] * 2,
                                  "conv_id long, turn long, role string, text string, cost int")
    rows = sorted(chat_format.format_chats(turns).collect(), key=lambda r: r.turn)
    assert len(rows) == len(roles) and {r.repair_cost for r in rows} == {min(chat_format.repair(roles)[0])}
    said = [chat_format.ROLES.index(r) for r in re.findall(r"<\|(\w+)\|>", "".join(r.rendered for r in rows))]
    assert all(b in chat_format.NEXT[a] for a, b in zip([chat_format.START, *said], said))
    assert chat_format.format_chats(turns.where("false")).count() == 0


def test_turns_without_a_number_fill_no_block(spark):
    rng = random.Random(8)  # made-up turns of no conversation and without numbers
    roles = [rng.choice(["user", "assistant", "bot"]) for _ in range(2 * chat_format.BLOCK_TURNS + 9)]
    turns = spark.createDataFrame([(None, None, r, f"{i:05}") for i, r in enumerate(roles)],
                                  "conv_id long, turn long, role string, text string")
    found = chat_format.format_chats(turns).collect()
    given = [r for r, _ in sorted(zip(roles, range(len(roles))))]
    assert len(found) == len(roles) and {r.repair_cost for r in found} == {min(chat_format.repair(given)[0])}


def test_verdicts_equal_plain_rules(spark):
    rng = random.Random(2)  # made-up addresses
    parts = ["net", "org", "com", "example", "a", "Example", "de", "en", "fr", "x", "casino", ""]
    urls = ["".join([rng.choice(["http://", "ftp://", "://", ""]), ".".join(rng.choices(parts, k=rng.randint(1, 4))),
                     *(f"/{rng.choice(parts)}" for _ in range(rng.randint(0, 3))), rng.choice(["", "?q=/x", "#a/b", "/?://"])])
            for _ in range(1500)]
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_filter.judge_urls(pages, url_filter.SITE_RULES, ()).collect():
        url = urls[r.page_id]
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host):])[0], host.lower()
        fit = [(h + p, v) for (h, p), v in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fit, key=lambda f: len(f[0]), default=(None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict), url
