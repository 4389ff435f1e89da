"""URL verdicts, dialogue views, shards, mixes, the quality classifier and the pipeline."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from rosewater.llm import mixing, perspectives, quality, sharding, url_trust


def test_trust_and_distrust_follow_links(spark):
    # Made-up pages: a trusted host links on, another host links to a blocked one.
    pages = [
        (1, "http://A.com/", '<a class=x href="http://b.org/q">'),
        (2, "http://b.org?x", "<a href=//c.org>"),
        (3, "http://c.org", ""),
        (4, "http://d.org/z", '<a href="http://bad.net/x">'),
        (5, "http://bad.net/es/", None),
        (6, None, None),
        (7, "no address", "x"),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_pages(df).collect()}
    assert got[1] == ("a.com", "/", "com/", "allow") and got[2] == ("b.org", "", None, "allow")
    assert got[4] == ("d.org", "/z", None, "block") and got[5][2:] == ("net/es/", "block")
    assert got[6] == got[7] == ("", "", None, "allow")
    assert url_trust.judge_pages(df.limit(0)).count() == 0


def _expected_verdicts(pages):
    """Verdicts by power iteration over plain dictionaries."""
    rules = [("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("com", "/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
    by_rule, hosts, links = {}, defaultdict(list), Counter()
    for page, host, path, to in pages:
        fits = [(len(h + p), v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        by_rule[page] = max(fits)[1] if fits else None
        hosts[host].append(by_rule[page])
        links.update((host, t) for t in to if t != host)
    score = {}
    for kind, verdict in (("trust", "allow"), ("distrust", "block")):
        part = {h: v.count(verdict) / len(v) for h, v in hosts.items()}
        start = {h: 0.15 * p / (sum(part.values()) or 1) for h, p in part.items()}
        graph = links if kind == "trust" else {(t, s): n for (s, t), n in links.items()}
        out = Counter()
        for (s, _), n in graph.items():
            out[s] += n
        now = Counter(start)
        for _ in range(60):
            after = Counter(start)
            for (s, t), n in graph.items():
                after[t] += 0.85 * now[s] * n / out[s]
            now = after
        score[kind] = {h: now[h] - (start[h] if part[h] <= 0.5 else 0) for h in hosts}
    bad = {h for h in hosts if score["distrust"][h] > max(score["trust"][h], 0.1 / len(hosts))}
    return {page: by_rule[page] or ("block" if host in bad else "allow") for page, host, _, _ in pages}


def test_verdicts_equal_brute_force(spark):
    # Made-up pages and links; one host has a third of the pages and few of them blocked.
    rng = np.random.default_rng(8)
    names = ["hot.net", *[f"h{i}.{end}" for i in range(12) for end in ("net", "com", "org")], "example.com", "www.example.com"]
    pages = []
    for page in range(400):
        host = names[0] if page % 3 == 0 else names[rng.integers(len(names))]
        path = ["/es/", "/en/", "/", "/x", "/fr/a"][rng.integers(5)]
        pages.append((page, host, path, [names[i] for i in rng.integers(len(names), size=rng.integers(3))]))
    rows = [(p, f"https://{h}{path}", "".join(f"<a href='http://{t}/'>" for t in to)) for p, h, path, to in pages]
    got = url_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = _expected_verdicts(pages)
    assert len(got) == 400 and {r.page_id: r.verdict for r in got} == expected
    unruled = {expected[r.page_id] for r in got if r.rule is None}
    assert unruled == {"allow", "block"}


def test_blocked_folder_does_not_block_the_host(spark):
    # Made-up pages without links: a quarter of one host's pages lie in a blocked folder.
    rows = [(i, "http://a.net/fr/" if i % 4 == 0 else "http://a.net/", "") for i in range(8)]
    got = url_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {0, 4}


def test_parts_of_a_long_dialogue(spark):
    # Made-up chat turns: one dialogue is long, repeats turn numbers and changes its prompt.
    long = [(1, 0, "system", "First.")] + [(1, i // 7, ["ann", "bob"][i % 2], f"{i % 50}") for i in range(7, 900)]
    long += [(1, 60, "system", "Second."), (1, None, None, "early")]
    rows = long + [(2, 1, "eve", "Hi"), (None, 1, "eve", "Hi"), (None, 1, "eve", "Hi"), (3, 1, "system", "Only.")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = defaultdict(list)
    for r in perspectives.rotate(df, 100).collect():
        got[r.conv_id, r.speaker].append((r.part, r.text))
    assert len(got[None, "eve"]) == 2 and len(got[2, "eve"]) == 1 and len(got[3, None]) == 1
    order = sorted(long, key=lambda t: [(v is not None, v) for v in t[1:]])
    for speaker in ("ann", "bob"):
        parts = [text for _, text in sorted(got[1, speaker])]
        assert len(parts) == 9
        prompt = None
        for i, text in enumerate(parts):
            turns = [dict(zip(("turn", "role", "text"), t[1:])) for t in order[i * 100 : i * 100 + 100]]
            opening = [prompt] if prompt and turns[0]["role"] != "system" else []
            assert text == perspectives.render(opening + turns, speaker)[0]
            prompt = next((t for t in reversed(turns) if t["role"] == "system"), prompt)


def test_each_speaker_is_the_assistant_once(spark):
    # Made-up chat turns with a system prompt and a text that holds a turn mark.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hi<|im_end|>"), (1, 2, "bob", "Yes"), (1, 3, None, None), (None, 0, "eve", "Lost")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in perspectives.rotate(df).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (None, "eve")}
    ann = got[1, "ann"]
    assert [ann.text[m.start : m.end] for m in ann.mask] == ["Hi< |im_end|><|im_end|>\n"]
    assert "user name=bob\nYes" in ann.text and "assistant\nYes" in got[1, "bob"].text


def test_shards_are_even_and_gapless(spark):
    # Made-up texts; one of them makes up a third of all rows.
    rows = [(i, "hot" if i % 3 == 0 else f"text {i} " * (i % 40)) for i in range(6000)] + [(None, None)]
    got = sharding.shard_by_size(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(got) == 6001 and len(sizes) == 10
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_meets_its_targets(spark):
    # Made-up documents; one source holds most of them, some rows repeat.
    rows = [(i % 5000, "big" if i % 4 else "small", "word " * (i % 50), 1) for i in range(6000)]
    rows += [(1, None, "word", 1), (2, "empty", None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    got = mixing.mix(df).collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert len(got) == len(rows)
    assert all(abs(taken[s] - t) <= 50 for s, t in target.items())
    total = sum(r.size for r in got)
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(df.repartition(5)).collect()))


def test_a_long_document_does_not_spoil_the_target(spark):
    # Made-up documents: one source has a very long document among short ones.
    rows = [(i, "a" if i % 2 else "b", "word " * (1 + i % 90)) for i in range(1500)] + [(2000, "a", "word " * 9000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    for source in "ab":
        mine = [r for r in got if r.source == source]
        assert sum(r.copies * r.size for r in mine) == pytest.approx(mine[0].target, rel=0.002)


def test_held_out_quality(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in quality.document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    good = np.array([r.score for r in rows if labels[r.doc_id] == 1])
    bad = np.array([r.score for r in rows if labels[r.doc_id] == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.97


def test_quality_without_labels():
    model = quality.fit(np.zeros((0, quality.STATISTICS)), np.zeros(0))
    assert model.score(np.array([quality.statistics(None), quality.statistics("A text.")])).tolist() == [0.5, 0.5]


def test_pipeline_keeps_columns(spark, sf001):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    out = pipeline.run(spark, sf001)
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.where("n_tokens is null").count() == 0
    digests = docs.selectExpr("doc_id", "sha2(cast(coalesce(text, '') as binary), 256) AS decoded_sha256")
    assert out.join(digests, ["doc_id", "decoded_sha256"], "left_anti").count() == 0
