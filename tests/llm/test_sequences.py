"""Infilling, packing and conversation repair on small odd rows, against brute force and round
trips. All texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from itertools import product

import numpy as np
import pytest

from loanbook.llm import packing, turn_repair
from loanbook.llm.infilling import SENTINELS, rearrange_texts, restore_texts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ------------------------------------------------------------------ infilling
def test_rearranged_texts_are_restored_and_follow_their_form(spark):
    texts = ["", None, "a", "née Ω 🜁 <", "has <P> inside", "<" * 40, "x\n" * 70_000] + [f"text number {i} <S <M" for i in range(60)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "no id", "kept"), (3, texts[3], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = restore_texts(rearrange_texts(docs)).collect()
    assert len(found) == len(rows) and {r["form"] for r in found} == {"plain", "psm", "spm"}
    for row in found:
        text = row["text"] or ""
        drawn = hashlib.sha256(f"1:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        h = [int(drawn[k:k + 8], 16) for k in range(0, 32, 8)]
        first, second = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        form = "plain" if not text or any(s in text for s in SENTINELS) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"]) == (len(text), form, *sizes)
        assert (row["output"], row["output_sha256"]) == (output, _sha(output))
        assert (row["restored"], row["restored_sha256"]) == (text, _sha(text))
    assert rearrange_texts(docs.limit(0)).count() == 0


# -------------------------------------------------------------------- packing
@pytest.mark.parametrize("sizes", [[], [5], [16] * 4, [9] * 7, [6, 5, 5] * 9, [7, 9, 8, 8, 3, 13], list(range(1, 17)) * 5])
def test_configurations_hold_every_piece_once(sizes):
    counts = np.bincount(sizes, minlength=17)
    chosen = packing.choose_configurations(counts, 16)
    held = [s for pieces, copies in chosen for s in pieces * copies]
    assert sorted(held) == sorted(sizes) and all(sum(pieces) <= 16 for pieces, _ in chosen)
    fewest = max(-(-sum(sizes) // 16), sum(s > 8 for s in sizes))
    assert sum(copies for _, copies in chosen) <= fewest + (1 if sizes else 0)


def test_a_hard_mix_of_lengths_needs_fewer_sequences_than_best_fit():
    counts = np.bincount(np.random.default_rng(1).integers(400, 1000, 20_000), minlength=2049)
    copies = [sum(n for _, n in found) for found in (packing.choose_configurations(counts, 2048), packing.best_fit(counts, 2048))]
    assert copies[0] < 0.98 * copies[1]


def test_packed_documents_can_be_read_back(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(VOCABULARY)
    library.no_truncation()
    texts = [None, "", "one", "one"] + [" ".join(f"w{k}" for k in range(i * 3)) for i in range(1, 30)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    packed = packing.pack_documents(docs.repartition(3), VOCABULARY, room=40, keep_tokens=True)
    pieces = sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = [r for r in pieces if r["doc_id"] == i]
        assert [(r["piece"], r["start"], r["length"]) for r in own] == [
            (k, 40 * k, min(40, len(ids) - 40 * k)) for k in range(-(-len(ids) // 40))]
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes()) for r in own]
    sequences = {r["sequence_id"]: np.frombuffer(r["tokens"], "<u4") for r in packing.join_sequences(packed).collect()}
    ends = dict.fromkeys(sequences, 0)
    for row in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends[row["sequence_id"]]
        ends[row["sequence_id"]] += row["length"]
        part = sequences[row["sequence_id"]][row["offset"]:ends[row["sequence_id"]]]
        assert part.tobytes() == row["tokens"]
    assert max(ends.values()) <= 40 and len(ends) <= -(-sum(ends.values()) // 40) + 1
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


# -------------------------------------------------------------- conversations
def _brute_force(turns):
    """The cheapest audit by trying every sequence of edits; turns are (initial, fault)."""
    best = (10 ** 9, "")
    for inserts in product(range(4), repeat=len(turns) + 1):
        if sum(inserts) > len(turns) + 2:
            continue
        for edits in product("DKR", repeat=len(turns)):
            audit = "".join("I" * n + e for n, e in zip(inserts, (*edits, "")))
            cost, roles, wanted = 0, "", iter(turns)
            for edit in audit:
                initial, fault = next(wanted) if edit != "I" else ("", 0)
                needed = "a" if roles[-1:] == "u" else "u"
                cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit] + (3 if fault == 3 and edit != "D" else 0)
                cost += 10 ** 9 if fault in (1, 2) and edit != "D" else 0
                roles += {"D": "", "K": initial}.get(edit, needed)
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, audit))
    return best


def test_audits_equal_brute_force_in_segments_of_any_size():
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice("ssuuuaaax"), rng.choice([0, 0, 0, 1, 3])) for _ in range(rng.randint(0, 4))]
        expected = _brute_force(turns)
        for segment in (1, 2, 32):
            found = turn_repair._audit(((0, initial, fault) for initial, fault in turns), segment)
            assert found[-2:] == expected, (turns, segment)


def test_long_conversations_are_audited_alike_in_any_segments():
    rng = random.Random(4)
    turns = [(k, rng.choice("uuaas"), rng.choice([0] * 8 + [1, 3])) for k in range(300)]
    assert turn_repair._audit(iter(turns), 16) == turn_repair._audit(iter(turns), 75)


def test_faults_and_repairs_of_small_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 8, "assistant", "Because"), (2, None, "user", " \n"),
        (3, None, None, None), (4, 1, "assistant", "Alone. "), (None, 1, "user", "No id."), (None, 2, "assistant", "None."),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    found = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_report(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", _sha("system:Be kind.\nuser:Hi!\nassistant:Hello.")),
        2: (2, 1, 1, 1, 2, 11, "DKDK", _sha("user:Why?\nassistant:Because")),
        3: (0, 1, 0, 0, 0, 4, "D", _sha("")),
        4: (0, 0, 0, 0, 0, 3, "IK", _sha("user:\nassistant:Alone. ")),
        None: (0, 0, 0, 0, 0, 0, "KK", _sha("user:No id.\nassistant:None.")),
    }
    assert turn_repair.repair_report(turns.limit(0)).count() == 0
