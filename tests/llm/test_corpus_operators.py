"""Corpus operators against plain Python on small rows made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickgraph.llm import credentials, decontamination, hosts, licenses, lines, near_duplicates, packing, quality, repeats, tokens
from clickgraph.session import fresh_path

SCHEMA = "doc_id long, text string, id long, a string, n long"


def documents(spark, texts):
    """Documents numbered from 0, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 7, None, None) for i, text in enumerate(texts)], SCHEMA)


def prose(seed, n):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=chosen.randint(2, 9))) for _ in range(n))


# Made up for the tests: missing, empty and blank texts, odd characters, repeats, and a long one.
ODD = [None, "", " \t\n", "Ünï cödé 😀\x0b\x0c", prose(1, 60), prose(1, 60), prose(2, 20_000), "the end " * 300]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_quality_measures_and_policy(spark):
    judged = quality.judge(documents(spark, [*ODD, "one two\none two\none two"]))
    rows = {r.doc_id: r for r in judged.select("doc_id", "ledger.*", quality.passes().alias("ok"), "a").collect()}
    assert [rows[i].n_words for i in range(4)] == [0, 0, 0, 3]
    assert rows[4].n_words == 60 and rows[4].n_repeat_words == 0 and rows[4].ok
    assert rows[7].n_repeat_words == 600 and not rows[7].ok
    assert rows[8].n_dup_lines == 2 and not rows[8].ok
    lost = {r.rule: (r.rejected, r.only_this) for r in quality.ablation(judged).collect()}
    assert lost["few_words"][0] == 5 and lost["repeated_words"][1] == 1


def test_shared_lines_stay_in_the_last_document(spark):
    menu = "Home | About us | Contact"
    texts = [f"{menu}\nfirst text", f"  {menu.upper()}\nsecond", f"third\n{menu}\n{menu}", "short\nx", "short", "short", None, ""]
    rows = {r.doc_id: r for r in lines.drop_shared_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(8)] == ["first text", "second", texts[2], "short\nx", "short", "short", "", ""]
    assert tuple(rows[0].line_dedup) == (2, 1) and rows[0].id == 7
    assert lines.drop_shared_lines(documents(spark, [])).count() == 0


def test_licenses_in_other_spelling(spark):
    text = (licenses.TEXTS / "MIT.txt").read_text().replace("<year> <copyright holders>", "2021 Jo Doe").upper().replace(",", " ,\n")
    found = licenses.scan_licenses(documents(spark, [text, "My text.\nReleased under the MIT License.", None, "", text + " not"]))
    rows = {r.doc_id: (r.license, r.license_notices) for r in found.collect()}
    assert rows == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}


def test_long_licenses_in_full(spark):
    names = ["Apache-2.0", "Artistic-1.0-Perl", "CC0-1.0", "GFDL-1.3-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"]
    texts = [(licenses.TEXTS / f"{name}.txt").read_text() for name in names]
    terms = texts[0][: texts[0].index("APPENDIX")]
    found = licenses.scan_licenses(documents(spark, [*[text.replace("\n", "\r\n") for text in texts], terms, texts[0][:5000]]))
    assert [r.license for r in found.orderBy("doc_id").collect()] == [*names, "Apache-2.0", None]


def test_secrets_by_shape_and_by_randomness(spark):
    # Invented credentials, none of them in use.
    key = "q7Zp4LxW9sVt2KdYb8RmNc3HfJ6gTa5E"
    texts = [f"é😀 PassWord = 'hunter2hunter2' and {key}", "token: short, thisisaverylongwordwithoutdigits", None, ""]
    rows = {r.doc_id: [(x.kind, x.start, x.end) for x in r.secrets] for r in credentials.find_secrets(documents(spark, texts), ["doc_id"]).collect()}
    start = texts[0].index(key)
    assert rows == {0: [("assign", 3, 29), ("random", start, start + len(key))], 1: [], 2: [], 3: []}


def test_random_keys_in_every_encoding(spark):
    # Invented keys, drawn for the test. Each is 30 characters long, so no known shape fits.
    chosen = random.Random(11)
    keys = ["".join(chosen.choices(alphabet, k=30)) for _, alphabet in credentials.ENCODINGS.values()]
    texts = [*[f"key {key} end" for key in keys], "key " + "abcdefghij" * 2 + "0123456789 end"]
    found = credentials.find_secrets(documents(spark, texts), ["doc_id"]).collect()
    assert {r.doc_id: [(x.kind, x.start, x.end) for x in r.secrets] for r in found} == {
        **{i: [("random", 4, 34)] for i in range(len(keys))}, len(keys): []
    }


def test_ordinary_names_are_no_secrets(spark):
    names = ["getUserAccountById2Name", "windows2000professional", "sha256WithRSAEncryption", "articles/2024/About/Us", "iso8859characterencoding"]
    names += ["mountain2valleyrailway", "HTTPServerErrorHandler2", "com/example/app/MainActivity7", "section-3-introduction-overview"]
    # Invented keys, drawn for the test.
    chosen = random.Random(12)
    keys = ["".join(chosen.choices(alphabet, k=31)) for _, alphabet in credentials.ENCODINGS.values()]
    rows = credentials.find_secrets(documents(spark, names * 30 + keys), ["doc_id"]).collect()
    assert {r.doc_id for r in rows if r.secrets} == set(range(30 * len(names), 30 * len(names) + len(keys)))


def test_known_shapes_match_a_plain_scan(spark):
    # Invented credentials and near misses.
    parts = ["password", "PassWd", "api_key", "apikey", "token", '"', "'", " ", ":", "=", "AKIA", "AKIAABCDEFGHIJKL", "0123456789abcdef" * 2, "abc12345", "short", "é😀", "\n", "A" * 9, "f" * 31, "secret="]
    chosen = random.Random(2)
    texts = ["".join(chosen.choices(parts, k=chosen.randint(1, 25))) for _ in range(300)]
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = {}
    for i, text in enumerate(texts):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        want[i] = sorted(spans)
    rows = credentials.find_secrets(documents(spark, texts), ["doc_id"]).collect()
    assert {r.doc_id: [(x.start, x["rank"], x.end) for x in r.secrets if x.kind != "random"] for r in rows} == want


def test_near_duplicates_match_all_pairs(spark):
    base = prose(3, 200).split()
    texts = [*ODD[:7], "two words", "TWO words"]
    for i in range(12):
        changed = list(base)
        for at in random.Random(i).sample(range(200), i // 2):
            changed[at] = "changed"
        texts.append(" ".join(changed))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts), 85).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_near_duplicates_in_one_large_group(spark, monkeypatch):
    # A chain of ever more changed texts: all share buckets, some link, and blocks hold a few texts each.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    base, texts = prose(8, 120).split(), []
    for i in range(150):
        changed, chosen = list(base), random.Random(i)
        for at in chosen.sample(range(120), chosen.choice([1, 2, 3, 4, 6])):
            changed[at] = f"new{chosen.randint(0, 2)}"
        texts.append(" ".join(changed))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents(spark, texts), 85).collect()}
    assert [rows[i] for i in range(len(texts))] == group and len(set(group)) > 5


def test_pipeline_stages_on_odd_rows(spark):
    text = prose(9, 80)
    columns = "doc_id long, text string, n_chars long, copy string, leaked string, line_dedup_at int, id long, ledger_ int"
    rows = [(1, text), (1, text), (2, text + " end"), (3, prose(10, 80)), (3, prose(11, 80)), (None, prose(12, 70)), (None, None), (4, "")]
    docs = spark.createDataFrame([(i, t, 0, "x", "y", 1, 2, 3) for i, t in rows], columns)
    assert corpus_pipeline.keep_good(spark, docs, "").columns == docs.columns == corpus_pipeline.drop_lines(spark, docs, "").columns
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(False, 1, text), (False, 3, min(rows[3][1], rows[4][1])), (True, 0, rows[5][1]), (True, 0, ""), (False, 4, "")]
    )
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    clean = decontamination.drop_leaks(docs, items)
    assert clean.columns == docs.columns and clean.where("doc_id < 3").count() == 0
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_lines, corpus_pipeline.drop_near_duplicates):
        assert stage(spark, docs.limit(0), "").count() == 0


def test_shared_lines_match_plain_python(spark):
    chosen = random.Random(6)
    known = ["A line that many documents have", "  a LINE that many documents have\t", "another quite long line here", "short", "", "Ünïcode line of some length é", "ÜNÏCODE line of some length é"]
    texts = ["\n".join(chosen.choices(known, k=chosen.randint(1, 6))) for _ in range(60)]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            holders[key(line)].add(i)
    keep = lambda i, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or i == max(holders[key(line)])
    want = {i: "\n".join(line for line in text.split("\n") if keep(i, line)) for i, text in enumerate(texts)}
    assert {r.doc_id: r.text for r in lines.drop_shared_lines(documents(spark, texts)).collect()} == want


def test_leaks_of_exact_and_edited_items(spark):
    item = prose(4, 40).split()
    edited = [*item[:9], "new", *item[10:25], "more", *item[25:]]
    texts = [f"before {' '.join(item).upper()} after", " ".join(edited), " ".join(item[:12]), None, prose(5, 400)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.score, 3) for r in decontamination.find_leaks(documents(spark, texts), items).collect()}
    assert found == {(0, 1): 1.0, (1, 1): 0.925}
    assert decontamination.find_leaks(documents(spark, texts), items.limit(0)).count() == 0
    assert sorted(r.doc_id for r in decontamination.drop_leaks(documents(spark, texts), items).collect()) == [2, 3, 4]


def test_edited_leaks_beside_an_exact_copy(spark):
    # Made up for the test: one exact copy, and copies with some of the words replaced, also evenly.
    item = prose(4, 40).split()
    texts = [" ".join(item)]
    for i in range(60):
        places = range(i % 5, 40, 5) if i < 5 else random.Random(i).sample(range(40), 6)
        texts.append(" ".join([*prose(100 + i, 30).split(), *("new" if at in places else word for at, word in enumerate(item))]))
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontamination.find_leaks(documents(spark, texts), items).collect()}
    expected = [decontamination.align(decontamination.plain_words(texts[0]), decontamination.plain_words(text))[0] / 40 for text in texts]
    assert found == {doc: score for doc, score in enumerate(expected) if score >= 0.6} and len(found) > 55


def test_previous_factors_match_a_scan_of_all():
    chosen = random.Random(12)
    for size, letters, length in [(300, "ab", 40), (400, "abcd", 9), (500, "a", 100), (200, "abcdefgh", 1), (700, "ab", 75)]:
        text = "".join(chosen.choices(letters, k=size)).encode()
        text += text[50:150]
        starts = np.arange(len(text) - length + 1)
        factors, places = repeats.previous_factors(np.frombuffer(text, np.uint8), starts, length)
        for at in starts:
            longest = max((n for n in range(length + 1) if n == 0 or 0 <= text.find(text[at : at + n]) < at), default=0)
            assert factors[at] == longest
            assert text[places[at] :][:longest] == text[at : at + longest] and places[at] < at if longest else places[at] == -1


@pytest.mark.parametrize("together", [repeats.SORTED_TOGETHER, 1])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_match_a_scan_of_all(spark, monkeypatch, keep_first, together):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    shared = prose(6, 30)
    texts = [*ODD, shared + prose(7, 20), prose(8, 30) + shared + "é", "ab" * 100]
    data = [(t or "").encode() for t in texts]
    places = defaultdict(list)
    for doc, value in enumerate(data):
        for at in range(len(value) - 59):
            places[value[at : at + 60]].append((doc, at))
    gone = defaultdict(set)
    for found in places.values():
        for doc, at in found[keep_first:] if len(found) > 1 else []:
            gone[doc].update(range(at, at + 60))
    rows = {r.doc_id: r for r in repeats.drop_repeats(documents(spark, texts), 60, keep_first).collect()}
    for doc, value in enumerate(data):
        assert bytes(rows[doc].kept) == bytes(b for at, b in enumerate(value) if at not in gone[doc])
        assert rows[doc].n_removed == len(gone[doc])


def test_token_store_gives_back_what_the_tokenizer_makes(spark, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    path = fresh_path(spark, "test-store")
    texts = [*ODD, "a  b\r\n\n c 's x'll.. <|endoftext|> y", "a\x1cb !!\x1c"]
    tokens.write_token_store(documents(spark, texts), path, tokenizer, end_id=0)
    start = 0
    for row in tokens.read_token_store(spark, path).orderBy("doc_id").collect():
        ids = [*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert tokens.read_token_store(spark, path, only=4).first().doc_id == 4


def test_packing_is_gapless_and_tight(spark, tokenizer):
    pieces = packing.cut_pieces(documents(spark, ODD), tokenizer, 512, 0)
    rows = packing.pack(pieces, 512).collect()
    sequences = defaultdict(list)
    for row in rows:
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert [offset for offset, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= sum(r.length for r in rows) // 512 + 2


def test_packed_documents_hold_their_tokens(spark):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = defaultdict(list)
    for row in corpus_pipeline.pack(spark, documents(spark, ODD), "").orderBy("doc_id", "piece").collect():
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert ids == {i: [*plain.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(ODD)}


def test_plan_is_near_the_lower_bound():
    chosen = random.Random(9)
    counts = Counter(min(4096, int(chosen.lognormvariate(6, 1.3)) + 1) for _ in range(50_000))
    assert packing.Plan(counts, 4096).sequences <= sum(k * n for k, n in counts.items()) // 4096 + 2
    assert packing.Plan({}, 10).sequences == 0


def fewest_sequences(pieces, capacity):
    """The best packing, by trying every place for every piece."""
    best = len(pieces)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(pieces):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= pieces[at]:
                left = list(rooms)
                left[left.index(room)] -= pieces[at]
                place(at + 1, left)
        place(at + 1, [*rooms, capacity - pieces[at]])

    place(0, [])
    return best


def test_fixed_sequences_leave_the_best_packing_possible(monkeypatch):
    monkeypatch.setattr(packing.Plan, "_best_fit", lambda self: None)
    chosen, fixed = random.Random(13), 0
    for _ in range(1500):
        pieces = sorted((chosen.randint(chosen.choice([3, 12]), 50) for _ in range(chosen.randint(1, 9))), reverse=True)
        plan = packing.Plan(Counter(pieces), 50)
        left = sorted((length for length, n in plan._left.items() for _ in range(n)), reverse=True)
        assert plan.sequences + fewest_sequences(left, 50) == fewest_sequences(pieces, 50)
        fixed += plan.sequences
    assert fixed > 1500


def test_pages_by_rule_and_by_links(spark):
    link = '<a href="https://bad.test/x">x</a>'
    pages = [(1, "http://a.Good.org/en/1?q", ""), (2, "https://bad.test/spam/", ""), (3, "https://friend.net/", link), (4, None, None), (5, "no address", ""), (6, "http://other.net#x", None)]
    rules = {"org/": "allow", "bad.test/": "block", "good.org/en/": "block"}
    judged = hosts.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert rows == {
        1: ("a.good.org", "/en/1", "good.org/en/", "block"),
        2: ("bad.test", "/spam/", "bad.test/", "block"),
        3: ("friend.net", "/", None, "block"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("other.net", "", None, "allow"),
    }


def test_distrust_reaches_hosts_many_links_away(spark):
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i - 1}.net/">x</a>' if i else "") for i in range(16)]
    judged = hosts.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), {"h0.net/": "block"})
    rows = {r.page_id: (r.verdict, r.distrust) for r in judged.collect()}
    assert rows == {i: ("block", pytest.approx(0.15 * 0.85**i)) for i in range(16)}


def test_only_hosts_of_one_owner_are_linked(spark):
    names = ["a.spam.co.uk", "honest.co.uk", "10.0.3.4", "99.9.3.4:80", "www.a.example.org", "me.github.io", "x.me.github.io", "org", "", "a" + ".b" * 200, "[::1]"]
    found = hosts.family_links(spark.createDataFrame([(n,) for n in names], "host string")).collect()
    assert {tuple(r) for r in found} == {("a.spam.co.uk", "spam.co.uk"), ("www.a.example.org", "a.example.org"), ("a.example.org", "example.org"), ("x.me.github.io", "me.github.io")}


def test_ranks_of_hosts_match_plain_python(spark):
    chosen = random.Random(5)
    edges = {(f"h{chosen.randrange(9)}", f"h{chosen.randrange(9)}"): chosen.randint(1, 4) for _ in range(25)}
    table = spark.createDataFrame([("trust", a, b, n) for (a, b), n in edges.items()], "kind string, source string, target string, weight long")
    seeds = spark.createDataFrame([("trust", "h1", 1.0), ("trust", "h2", 0.5)], "kind string, host string, rank double")
    ranks = {f"h{i}": 0.0 for i in range(9)}
    for _ in range(200):
        new = {h: 0.15 * {"h1": 1.0, "h2": 0.5}.get(h, 0) for h in ranks}
        for (a, b), n in edges.items():
            new[b] += 0.85 * ranks[a] * n / sum(m for (x, _), m in edges.items() if x == a)
        ranks = new
    got = {r.host: r["rank"] for r in hosts.propagate(table, seeds).collect()}
    assert all(got.get(h, 0) == pytest.approx(rank, abs=1e-5) for h, rank in ranks.items())


def test_results_on_empty_tables(spark):
    none = documents(spark, [])
    assert quality.judge(none).count() == licenses.scan_licenses(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == repeats.drop_repeats(none).count() == 0
    assert credentials.find_secrets(none, ["doc_id"]).select(F.size("secrets")).count() == 0
