"""Corpus operators against plain versions of the same definitions, on small rows with odd cases."""

import base64
import gzip
import hashlib
import math
import os
import random
import re
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from playlens.llm import ngram_join, suffix_dedup
from playlens.llm.components import components
from playlens.llm.decontamination import drop_leaks, find_leaks
from playlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from playlens.llm.language_id import identify_languages, language_profiles
from playlens.llm.license_scan import full_texts, scan_licenses
from playlens.llm.ngram_join import drop_similar, similar_groups
from playlens.llm.quality import fit_quality, keep_good, score_quality
from playlens.llm.secret_scan import find_secrets
from playlens.llm.sentencepiece_codec import encode_documents, read_model
from playlens.llm.suffix_dedup import remove_repeats
from playlens.llm.textblocks import stored, text_session
from playlens.llm.url_filter import judge_urls

# The last columns clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, score double, id string, keep string"


def prose(rng, words):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "tes", "ur", "en"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def texts():
    rng = random.Random(4)
    base = [prose(rng, n) for n in (1, 2, 3, 5, 40, 80, 200, 3000)]
    near = base[6].split()
    near[100] = "changed"
    return [None, "", "   ", *base, base[5], base[5], " ".join(near), base[4] + "\n" + base[6], "é漢 😀  x",
            "no" * 400, None, base[0]]


@pytest.fixture(scope="module")
def docs(spark):
    text_session(spark)
    rows = [(i, text, "xx", 0.0, "a", None) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(frame):
    return {row[0]: tuple(row[1:]) for row in frame.collect()}


def test_encoding_equals_the_library(docs, nothing):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = encode_documents(docs, read_model(path))
    for row in found.collect():
        ids = library.encode(texts()[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert row["token_ids"] == ids and row["n_tokens"] == len(ids)
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert encode_documents(nothing, read_model(path)).count() == 0


def test_secrets_under_nested_encodings(spark, nothing):
    secret = "password = made-up-value-1"  # made up for the test
    packed = base64.b64encode(gzip.compress(quote(secret).encode())).decode()
    rows = [(1, f"é {secret}."), (2, f"é {quote(secret, safe='')} x"), (3, f"see {packed} x"), (4, None), (5, "plain"),
            (6, "token=ab " + "AKIA" + "B2" * 8 + " " + "0f" * 12)]
    found = by_id(find_secrets(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1][:3] == (1, 0, 0) and found[1][3] == found[1][4] == f"assign:2:{2 + len(secret) + 1}"
    assert found[2][3:5] == ("", f"assign:2:{2 + len(quote(secret, safe=''))}")
    assert found[3][3:5] == ("", f"assign:4:{4 + len(packed)}")
    assert found[4] == found[5] == (0, 0, 0, "", "", 0)
    assert found[6][:4] == (0, 1, 1, "access:9:29,hex:30:54")
    assert find_secrets(nothing).count() == 0


def test_secrets_in_wrapped_cut_and_joined_base64(spark):
    secret = "password = made-up-value-1"  # made up for the test, as are the texts around it
    noise = random.Random(3).randbytes(1500).hex(" ")
    packed = gzip.compress(f"{noise} {secret}".encode())
    wrapped = base64.encodebytes(packed).decode().strip()
    plain = base64.b64encode(f"{secret} and more text".encode()).decode()
    members = base64.b64encode(gzip.compress(b"first member") + gzip.compress(secret.encode())).decode()
    cut = base64.b64encode(gzip.compress(f"{secret} {noise}".encode())[:-400]).decode()
    lines = base64.encodebytes(f"{'some words ' * 20}{secret}; {'more words ' * 9}".encode()).decode()
    rows = [wrapped, wrapped.replace("\n", "\\n"), f"http://a.example/some/path/{plain}/next/page", members, cut, lines,
            f"{plain}\nHello world"]
    found = by_id(find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    assert {i for i, row in found.items() if "assign" in row[4]} == set(range(len(rows)))
    assert [found[i][5] for i in range(len(rows))] == [0, 0, 0, 0, 1, 0, 0]
    assert found[0][4] == f"assign:0:{len(wrapped)}"
    assert found[2][4] == f"assign:27:{27 + -(-len(secret) * 4 // 3)}"


def test_secrets_beside_unusual_characters(spark):
    secret = b"password = made-up-value-1"  # made up for the test, as are the damaged texts around it
    odd = ["a\u00a0b\u3000c ".encode(), "\ufeff".encode(), "\U0001f469\u200d\U0001f4bb ".encode(), b"page\f", b"caf\xe9 au lait ",
           b"some text " * 40 + bytes(range(128, 256)) * 8 + b" more text " * 60]
    rows = [base64.b64encode(text + secret).decode() for text in odd]
    rows += [base64.b64encode(gzip.compress(text + secret)).decode() for text in odd]
    found = by_id(find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    for i, text in enumerate(odd):
        assert found[i][4] == f"assign:{len(text) * 4 // 3}:{-(-(len(text) + len(secret)) * 4 // 3)}"
        assert found[i + len(odd)][4] == f"assign:0:{len(rows[i + len(odd)])}"


def test_leaks_with_edits(spark, docs, nothing):
    item = texts()[9][:240]
    edited = item[:50] + "zz" + item[52:120] + item[123:]
    items = spark.createDataFrame([(1, item), (2, None), (3, "tiny"), (4, "q" * 90)], "item_id long, text string")
    extra = spark.createDataFrame([(100, "before " + edited + " after"), (101, item[:100])], "doc_id long, text string")
    found = {(row[0], row[1]): row[2] for row in find_leaks(docs.select("doc_id", "text").union(extra), items).collect()}
    whole = {(i, 1) for i, text in enumerate(texts()) if text and item in text}
    assert {pair for pair, edits in found.items() if edits == 0} == whole
    assert found.keys() - whole == {(100, 1)} and 0 < found[100, 1] <= 5
    assert drop_leaks(docs, items).count() == len(texts()) - len(whole)
    assert drop_leaks(docs, items).columns == docs.columns
    assert find_leaks(nothing, items).count() == find_leaks(docs, items.where("false")).count() == 0


def test_url_rules(spark):
    urls = ["http://a.net/x", "https://A.Example.NET/en/1?q", "http://example.net/english", "http://badnet/x",
            "http://x.org/cheap-pills/", "http://x.org/fr/cheap-pills", "no scheme", None, "", "http://x.org?casino", "http://a.net/x"]
    rules = spark.createDataFrame([("site", "net/", "block"), ("site", "example.net/en/", "allow"), ("site", "org/fr/", "allow"),
                                   ("word", "cheap-pills", "block"), ("word", "casino", "block")],
                                  "kind string, rule string, action string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    found = by_id(judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict"))
    assert found == {0: ("a.net", "/x", "net/", "block"), 1: ("a.example.net", "/en/1", "example.net/en/", "allow"),
                     2: ("example.net", "/english", "net/", "block"), 3: ("badnet", "/x", None, "allow"),
                     4: ("x.org", "/cheap-pills/", None, "block"), 5: ("x.org", "/fr/cheap-pills", "org/fr/", "allow"),
                     6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
                     9: ("x.org", "", None, "allow"), 10: ("a.net", "/x", "net/", "block")}
    assert judge_urls(pages.where("false"), rules).count() == 0


def group_roots(links, nodes):
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_and_clusters(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 130)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(7, 7)]
    want = group_roots(links, {n for pair in links for n in pair})
    found = by_id(components(spark.createDataFrame(links, "a long, b long")))
    assert {n: r[0] for n, r in found.items()} == {n: r for n, r in want.items() if n != r}


def all_pairs_groups(given, size, percent):
    """(set size, smallest linked id) of every text, from all pairs."""
    sets = {}
    for i, text in enumerate(given):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    roots = group_roots(links, sets)
    return {i: (len(sets[i]), roots[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 20)])
def test_similar_groups_equal_all_pairs(docs, size, percent):
    assert by_id(similar_groups(docs, size, percent)) == all_pairs_groups(texts(), size, percent)


def edited(rng, words):
    """A copy with up to six words changed, left out or added."""
    words = list(words)
    for _ in range(rng.randint(0, 6)):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = rng.choice([[], [f"new{rng.randrange(50)}"]])
    return " ".join(words)


def test_many_copies_around_the_threshold(spark):
    rng = random.Random(9)
    text_session(spark)
    base = [prose(rng, 120).split() for _ in range(2)]
    given = [edited(rng, base[i % 8 == 0]) for i in range(240)]
    want = all_pairs_groups(given, 3, 90)
    assert len({root for _, root in want.values()}) > 20
    found = similar_groups(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string"), 3, 90)
    assert by_id(found) == want


def test_near_copies_are_not_compared_all_with_all(spark, monkeypatch):
    rng, compared = random.Random(5), []
    given = []
    for _ in range(10):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
        given += [" ".join([*words, f"end{k}"]) for k in range(8)]
    within_bounds = ngram_join._within_bounds

    def counted(pairs, *others):
        compared.append(pairs.count())
        return within_bounds(pairs, *others)

    monkeypatch.setattr(ngram_join, "_within_bounds", counted)
    found = similar_groups(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string"), 3, 90)
    assert {row["doc_id"]: row["component_id"] for row in found.collect()} == {k: k - k % 8 for k in range(80)}
    # All pairs of the ten groups would be 280.
    assert sum(compared) < 2 * len(given)


def test_similar_documents_leave_one(docs, nothing):
    kept = drop_similar(docs, 5, 80)
    assert kept.columns == docs.columns
    assert {row["doc_id"] for row in kept.collect()} >= {0, 1, 2, 9} and kept.count() < docs.count()
    assert similar_groups(nothing).count() == 0


def test_quality_learns_and_survives_odd_labels(spark, docs, nothing):
    rng = random.Random(8)
    rows = [(i, prose(rng, 60) if i % 2 else " ".join(["###"] * 60), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(table.drop("quality"), table.where("doc_id < 300").select("doc_id", "quality"))
    scored = score_quality(table.drop("quality"), model).join(table, "doc_id").where("doc_id >= 300")
    assert scored.where("predicted = quality").count() == 100
    assert keep_good(table, model).count() == 200
    assert score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    untaught = fit_quality(docs, table.where("false"))
    assert {row["score"] for row in score_quality(docs, untaught).collect()} == {0.5}
    assert score_quality(nothing, fit_quality(nothing, table.where("false"))).count() == 0


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/LICENSE", "x\nLicensed under the Apache License, Version 2.0\ny"),
            ("a/b/c/one.txt", None), ("a/two.txt", "words"), ("a/three.txt", "Licensed under CC BY-NC 4.0."), ("z/four.txt", ""),
            (None, "words"), ("a/two.txt", "words")]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string").withColumn("license", F.lit(0)))
    got = sorted(((r["path"] or "", r["license"], r["origin"], r["license_dir"]) for r in found.collect()), key=str)
    assert got == sorted([("a/LICENSE", "MIT", "own", None), ("a/b/LICENSE", "Apache-2.0", "own", None),
                          ("a/b/c/one.txt", "Apache-2.0", "inherited", "a/b"), ("a/two.txt", "MIT", "inherited", "a"),
                          ("a/two.txt", "MIT", "inherited", "a"), ("a/three.txt", "CC-BY-NC-4.0", "own", None),
                          ("z/four.txt", None, None, None), ("", None, None, None)], key=str)


def test_notices_among_other_words_get_the_exact_cosine(spark):
    notice = "Released under the MIT License"
    filler = [f"some common words here w{i}" for i in range(400)]
    given = [*filler, notice + " some common", notice + " w7 here", "x\n" + notice + " w8 w9 unheard words\ny"]
    sets = [set(re.findall(r"\w+", text.lower())) for text in given]

    def weigh(text):
        return {w: math.log((len(given) + 1) / (sum(w in s for s in sets) + 1)) + 1 for w in text.lower().split()}

    def cosine(a, b):
        return sum(a[w] * b.get(w, 0) for w in a) / math.hypot(*a.values()) / math.hypot(*b.values())

    table = spark.createDataFrame([(str(i), text) for i, text in enumerate(given)], "path string, text string")
    found = by_id(scan_licenses(table, templates={"MIT": [notice]}))
    want = {str(i): cosine(weigh(notice), weigh(given[i].split("\n")[i == 402])) for i in (400, 401, 402)}
    assert want["400"] > 0.9 and {i for i, row in found.items() if row[0]} == {i for i, score in want.items() if score >= 0.6}
    assert all(found[i][1] == pytest.approx(score) for i, score in want.items() if score >= 0.6)


def test_neighbouring_licences_are_told_apart(spark):
    whole = full_texts()
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
              "Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n"
              "# (at your option) any later version.\n#\nimport os\n")
    code = "\n".join(f"value{i} = call{i}(other{i})" for i in range(300))
    given = [(name, f"Copyright 2020 Some One\n\n{text}") for name, text in whole.items()]
    given += [("GPL-2.0", "GNU General Public License, version 2"), ("GPL-1.0-or-later", "GNU GENERAL PUBLIC LICENSE"),
              ("ISC", "Released under the ISC License"), ("GPL-3.0", header.format(3) + code), ("GPL-2.0", header.format(2) + code),
              ("BSD-2-Clause", "/* " + whole["BSD-2-Clause"] + " */\n" + code), ("BSD-3-Clause", whole["BSD-3-Clause"] + code),
              (None, code), (None, "The work of the house is in the hands of the people and the law of the land.")]
    table = spark.createDataFrame([(str(i), text) for i, (_, text) in enumerate(given)], "path string, text string")
    found = by_id(scan_licenses(table))
    assert [found[str(i)][0] for i in range(len(given))] == [name for name, _ in given]


def test_repeats_equal_a_set_of_all_windows(docs, nothing):
    seen, want = set(), {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        want[i] = (len(data), sum(gone), len([run for run in bytes(gone).split(b"\0") if run]), hashlib.sha256(kept).hexdigest())
    assert by_id(remove_repeats(docs, keep_text=False)) == want
    assert remove_repeats(nothing).count() == 0


def test_edited_copies_are_not_compared_window_by_window(spark, monkeypatch):
    rng = random.Random(6)
    base = prose(rng, 600).split()
    copies = [" ".join(base[:k] + [f"edit{k}"] + base[k + 1:]) for k in range(5, 595, 10)]
    kept = []

    def counted(rows):
        kept.append(stored(rows))
        return kept[-1]

    monkeypatch.setattr(suffix_dedup, "stored", counted)
    found = remove_repeats(spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string"))
    assert all(row["n_removed"] > row["n_bytes"] - 250 for row in found.where("doc_id > 0").collect())
    assert sum(rows.count() for rows in kept) < sum(map(len, copies)) / 20


def test_languages(spark, nothing):
    rng = random.Random(1)
    def first():
        return prose(rng, 50)

    rows = [(i, first() if i % 2 else first()[::-1], "ab" if i % 2 else "ba") for i in range(60)]
    table = spark.createDataFrame(rows + [(100, None, "ab"), (101, "12 .", None)], "doc_id long, text string, lang string")
    profiles = language_profiles(table.where("doc_id < 40 or doc_id >= 100"))
    found = by_id(identify_languages(table, profiles))
    assert sorted(profiles) == ["ab", "ba"]
    assert sum(found[i][0] == rows[i][2] for i in range(40, 60)) >= 19
    assert found[100] == found[101] == ("und", 0.0)
    assert identify_languages(nothing, profiles).count() == 0
    assert {row["lang_pred"] for row in identify_languages(table, {}).collect()} == {"und"}


def test_exact_duplicates(docs, nothing):
    groups = {}
    for i, text in enumerate(texts()):
        groups.setdefault(text or "", []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert by_id(exact_duplicates(docs)) == want
    assert {row["doc_id"] for row in drop_exact_duplicates(docs).collect()} == {max(ids) for ids in groups.values()}
    assert exact_duplicates(nothing).count() == 0
