"""Token alignment against a plain two-pointer version, on small rows with odd cases."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from playlens.llm import token_alignment
from playlens.llm.sentencepiece_codec import read_model
from playlens.llm.textblocks import text_session
from playlens.llm.token_alignment import LANE, align_tokens, byte_level_alphabet, merge_lanes

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST = read_model(os.path.join(FOLDER, "byte_bpe_50k.json"))
SECOND = read_model(os.path.join(FOLDER, "piece_bpe_32k.model"))
NOTHING = (0, 0, 0, 0, "", 0, 0)


def plain(texts):
    """The same definitions, text by text and link by link."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_str(FIRST.decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=SECOND)
    letters = byte_level_alphabet()
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        own = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        other = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                 else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(own) == b"".join(other) == (" " + text).encode():
            rows.append(None)
            continue
        i = j = end_a = end_b = 0
        links, groups, group = [], [], ([], [])
        end_a, end_b = len(own[0]), len(other[0])
        while i < len(a):
            links.append((a[i], b[j]))
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                group[0].append(a[i])
            if step_b:
                group[1].append(b[j])
            if step_a and step_b:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
            if step_a:
                i += 1
                end_a += len(own[i]) if i < len(a) else 0
            if step_b:
                j += 1
                end_b += len(other[j]) if j < len(b) else 0
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    best = Counter()
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    return [NOTHING if row is None else
            (row[0], row[1], len(row[2]), len(row[3]), hashlib.sha256(";".join(row[2]).encode()).hexdigest(),
             sum(counts[link] == best[link[1]] for link in row[3]), sum(counts[link] for link in row[3]))
            for row in rows]


def odd_texts():
    rng = random.Random(8)
    bits = ["a", "the", " ", "  ", "\n", "é", "漢字", "😀", "'s", "12", "!?", "<s>", "<|endoftext|>", "\x00", "ﬁ", "　", "ing"]
    made = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    return [None, "", " ", "   ", "a literal ▁ mark", "no" * 3000, "word " * 1500, *made, made[0], made[0], None]


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]


@pytest.mark.parametrize("parts", [1, 7])
def test_equals_plain_alignment(spark, parts):
    texts = odd_texts()
    # The last columns clash with names that the operator uses itself.
    docs = text_session(spark).createDataFrame(
        [(k, text, "x", 0, "y") for k, text in enumerate(texts)],
        "doc_id long, text string, id string, block int, pair string").repartition(parts)
    found = {row["doc_id"]: tuple(row[name] for name in COLUMNS)
             for row in align_tokens(docs, FIRST, SECOND).collect()}
    assert [found[k] for k in range(len(texts))] == plain(texts)


def test_long_text_in_parts_equals_plain_alignment(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9))) for _ in range(4000)]
    text = " ".join(rng.choice(words) for _ in range(500_000))
    docs = text_session(spark).createDataFrame([(None, text), (1, "abc")], "doc_id long, text string")
    rows = align_tokens(docs, FIRST, SECOND, keep_groups=True).collect()
    found = {row["doc_id"]: row for row in rows}
    assert [tuple(found[key][name] for name in COLUMNS) for key in (None, 1)] == plain([text, "abc"])
    assert hashlib.sha256(found[None]["groups"].encode()).hexdigest() == found[None]["groups_sha256"]


def test_no_rows(spark):
    docs = text_session(spark).createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, FIRST, SECOND).collect() == []


def test_lanes_do_not_change_the_merge():
    rng = np.random.default_rng(1)
    ends_a = np.cumsum(rng.integers(1, 40, 5000))
    ends_b = np.unique(np.append(rng.choice(ends_a[-1], 4000) + 1, ends_a[-1]))
    one = merge_lanes(ends_a, ends_b, np.array([0]))
    many = merge_lanes(ends_a, ends_b, np.arange(0, ends_a[-1], LANE // 8))
    assert sorted(zip(*map(np.ndarray.tolist, one[:2]))) == sorted(zip(*map(np.ndarray.tolist, many[:2])))
    assert one[2].tolist() == many[2].tolist()


def test_stored_rows_stay_small_however_many_documents_a_batch_has(spark, monkeypatch):
    rng, sizes = random.Random(3), []
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(150)) for _ in range(200)]
    keep = token_alignment.stored

    def measured(rows):
        rows = keep(rows)
        sizes.append(rows.selectExpr("max(length(to_json(struct(*))))").first()[0])
        return rows

    monkeypatch.setattr(token_alignment, "stored", measured)
    docs = text_session(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert align_tokens(docs, FIRST, SECOND).count() == 200
    assert max(sizes) < 50_000
