import json
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from logtide.llm import range_coder, token_files
from logtide.llm.bpe import encode_documents, tokenizer_file
from logtide.llm.token_files import WordIds, read_token_files, write_token_files
from tests.llm.frames import ODD_TEXTS, documents

#: Made up to hit word ends, marks, foreign letters and special tokens.
PIECES = ["a", "th", "ing", "tion", "'s", "'", "!!", " ", "\n", "\x1c", "\x85", "é", "Σ", "ΑΣ", "İ", "J̌", "1", "²",
          "日本", "\U0001f600", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "​", "\x00"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def texts():
    rng = random.Random(4)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(700)] + \
        ["".join(rng.choices("aehtinorsg", k=rng.randint(1, 25))) for _ in range(700)] + ODD_TEXTS


def test_same_ids_and_text_as_the_library(spark, library):
    given = texts()
    rows = {r.doc_id: r for r in encode_documents(documents(spark, given)).collect()}
    for i, text in enumerate(given):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (rows[i].n_tokens, rows[i].token_ids, rows[i].decoded) == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
    assert encode_documents(documents(spark, [])).count() == 0


def test_token_files_round_trip_in_order_of_keys(spark, library, tmp_path):
    given = texts()[500:900] + ODD_TEXTS
    docs = documents(spark, [(7 * i % 1009, t) for i, t in enumerate(given)])
    write_token_files(docs, f"{tmp_path}/files", end=2, segment=500)
    read = read_token_files(spark, f"{tmp_path}/files", "crc long", lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),))
    expected, start = [], 0
    for key, text in sorted((7 * i % 1009, t) for i, t in enumerate(given)):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in read.collect()) == expected


def test_token_files_of_an_empty_table_and_null_keys(spark, tmp_path):
    for name, rows, count in (("none", [], 0), ("null", [(None, "a b"), (None, None), (1, "c")], 3)):
        write_token_files(documents(spark, rows), f"{tmp_path}/{name}", end=2)
        assert read_token_files(spark, f"{tmp_path}/{name}", "n long", lambda ids: (len(ids),)).count() == count


def test_words_have_the_library_s_ids_whichever_way_they_take(library, monkeypatch):
    letters = [chr(c) for c in range(0x41, 0x250) if chr(c).isalpha()]
    words = letters + [f"The{c}{s}" for c in letters for s in ("", ".", "'s", "!'", "-x", "<|endoftext|>")] + [f"is{chr(c)}" for c in range(33, 127)]
    want = [library.encode(w, add_special_tokens=False).ids for w in words]
    spec = json.loads(tokenizer_file(None))
    other = spec | {"pre_tokenizer": {"type": "Sequence", "pretokenizers": spec["pre_tokenizer"]["pretokenizers"][:1] * 2 + spec["pre_tokenizer"]["pretokenizers"][1:]}}
    for rules, plain in ((spec, True), (other, False)):
        coder = WordIds(json.dumps(rules))
        assert coder.plain == plain
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in coder.look_up(words)] == want
    monkeypatch.setattr(token_files, "REMEMBERED", 20)  # words are forgotten between batches
    for start in range(0, len(words), 37):
        lot = words[start : start + 40]
        ids, counts = coder.encode([" ".join(lot), None, *lot[:3]], 2)
        given = [sum(want[start : start + 40], []), [], *want[start : start + 3]]
        assert ids.tolist() == [i for w in given for i in [*w, 2]] and counts.tolist() == [len(w) + 1 for w in given]


def test_a_piece_is_encoded_once_however_its_word_is_written(monkeypatch):
    coder, asked = WordIds(tokenizer_file(None)), []
    look_up = coder.look_up
    monkeypatch.setattr(coder, "look_up", lambda words: asked.extend(words) or look_up(words))
    for texts in (["Rain rain. RAIN!", "(rain) rain."], ["rain, Rain."]):
        coder.encode(texts, 2)
    assert sorted(asked) == ["", "!", "(rain)", ",", ".", "rain"]


@pytest.mark.parametrize("count", [0, 1, 2, 17, 4095, 4096, 4097, 9000])
@pytest.mark.parametrize("most", [1, 3, 400, 49_000, 2**32 - 1])
def test_range_coder_round_trip(count, most):
    ids = np.random.default_rng(count).integers(0, most, count, dtype=np.uint64, endpoint=True).astype("<u4")
    data = range_coder.encode(ids)
    assert (range_coder.decode(data) == ids).all()
    assert (range_coder.decode(data, slice(1, None)) == ids[range_coder.BLOCK :]).all()


def test_range_coder_carries_into_words_long_written():
    writer, low, words = range_coder.Writer(60, 1), 0, 0
    for now in range(60):  # keep just below one half, then step over it
        part = int(writer.width[0]) >> range_coder.TOTAL_BITS
        start = ((1 << 63 + 32 * words) - low) // part + (now == 59)
        low += part * start
        writer.code(now, np.array([start], np.uint64), np.array([1], np.uint64))
        if writer.written[now, 0]:
            low, words = low << 32, words + 1
    assert words > 20 and low >> 63 + 32 * words == 1
    found, used = writer.finish()
    assert used.tolist() == [words + 2] and int.from_bytes(found.astype(">u4").tobytes()) == low


def test_damage_is_found_and_repetition_is_cheap():
    ids = np.tile(np.arange(50, dtype="<u4"), 400)
    data = range_coder.encode(ids)
    assert len(data) < len(ids) / 2
    with pytest.raises((ValueError, IndexError)):
        range_coder.decode(data[:60] + bytes(b ^ 0x55 for b in data[60:200]) + data[200:])
