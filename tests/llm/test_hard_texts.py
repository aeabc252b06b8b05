"""Texts that repeat themselves: long runs of one character and long chains of escapes."""

import random
import time

import pyarrow as pa
import pytest

from playlens.llm import decontamination as D
from playlens.llm.secret_scan import scan_layers


def _words(rng, size):
    return "".join(rng.choice("abcdefgh ") for _ in range(size)).strip()


def _distance(item: str, text: str) -> int:
    """The least number of edits that turn ``item`` into some part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (letter != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("portion", [50, 1 << 21])
def test_leaks_equal_full_alignment(monkeypatch, portion):
    monkeypatch.setattr(D, "PORTION", portion)
    rng = random.Random(5)
    items = [(k, _words(rng, 40) + " " * 12 + _words(rng, 30)) for k in range(6)]
    texts = []
    for _ in range(25):
        part = list(rng.choice(items)[1])
        for _ in range(rng.randrange(12)):
            part[rng.randrange(len(part))] = rng.choice(["", "x", "yz"])
        texts.append(_words(rng, 60) + " " * rng.choice([1, 300]) + "".join(part) + " " * rng.choice([0, 300]))
    index = D.build_index(items)
    want = {(r, i): _distance(index.texts[i].decode(), text) for r, text in enumerate(texts) for i in range(len(items))}
    want = {key: edits for key, edits in want.items() if edits <= index.budgets[key[1]]}
    found = {(r, i): edits for r, i, edits in D._matches(index, pa.array(texts))}
    assert found.keys() == want.keys() and len(want) > 5
    assert all(want[key] <= edits for key, edits in found.items())


def test_ten_megabytes_of_one_character():
    rng = random.Random(6)
    items = [(k, _words(rng, 30) + " " * 40 + _words(rng, 60)) for k in range(200)]
    text = " " * 5_000_000 + items[7][1] + " " * 5_000_000
    start = time.monotonic()
    assert list(D._matches(D.build_index(items), pa.array([text]))) == [(0, 7, 0)]
    assert time.monotonic() - start < 30


@pytest.mark.parametrize("chain, last", [("%" + "25" * 500_000, "3D"), ("\\" + "x5c" * 300_000, "x3d"),
                                         ("\\" + "u005c" * 200_000, "u003d")])
def test_long_chain_of_escaped_escapes(chain, last):
    text = f"password{chain}{last}madeup99 end"  # an invented credential
    start = time.monotonic()
    found, unread = scan_layers(text)
    assert (0, 0, len(text) - 4) in found and unread == 0
    assert time.monotonic() - start < 30
