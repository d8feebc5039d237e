import os
from collections import Counter
from hashlib import sha256

import pytest

from somnus.llm import token_alignment
from tests.llm.texts import ODD, prose

TEXTS = ODD + ["a▁b", "a▁b c", "tab\tand\r\nline \n", "\nfirst", " two", "x\n y \nz", "ends \n", "<0x0A> <s> \x00 ﻿"] + [
    prose(i, 60 + 30 * i) for i in range(12)] * 2


def plain(texts, folder):
    """The same figures from whole texts, link by link."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = {}
    for b in range(256):  # the byte behind each letter of the byte alphabet, from single characters
        for character in (chr(b), "é", "中", "\U0001F600"):
            for letter, byte in zip("".join(p for p, _ in first.pre_tokenizer.pre_tokenize_str(character)), character.encode()):
                alphabet[letter] = byte
    rest = sorted(set(range(256)) - set(alphabet.values()))
    plain_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain_bytes]
    for b in rest:
        alphabet[chr(b) if b in plain_bytes else chr(256 + others.index(b))] = b

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace(
            "▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces_a, pieces_b = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or b"".join(pieces_a) != b" " + text.encode() or b"".join(pieces_b) != b" " + text.encode():
            found.append((0, 0, "", []))
            continue
        links, groups, i, j, end_a, end_b, start = [], [], 0, 0, len(pieces_a[0]), len(pieces_b[0]), (0, 0)
        while True:
            links.append((a[i], b[j]))
            if end_a == end_b:
                groups.append(",".join(map(str, a[start[0]:i + 1])) + "|" + ",".join(map(str, b[start[1]:j + 1])))
                start = i + 1, j + 1
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                i += 1
                if i == len(a):
                    break
                end_a += len(pieces_a[i])
            if step_b:
                j += 1
                end_b += len(pieces_b[j])
        counts.update(links)
        found.append((len(a), len(b), ";".join(groups), links))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(n_a, n_b, groups.count("|"), len(links), sum(counts[x] == most[x[1]] for x in links),
             sum(counts[x] for x in links), groups) for n_a, n_b, groups, links in found]


@pytest.mark.parametrize("block_bytes", [1, 1 << 24])
def test_alignment_equals_a_plain_count(spark, monkeypatch, block_bytes):
    pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = os.environ["TOKENIZER_DIR"]
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(3)
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = sorted(tuple(r) for r in token_alignment.align_tokenizers(docs, *files).collect())
    want = plain(TEXTS, folder)
    assert got == [(i, *w) for i, w in enumerate(want)]
    hashed = dict(token_alignment.align_tokenizers(docs, *files, digest=True).select("doc_id", "groups").collect())
    assert hashed == {i: sha256(w[-1].encode()).hexdigest() if w[-1] else "" for i, w in enumerate(want)}
    assert token_alignment.align_tokenizers(docs.where("false"), *files).collect() == []


def test_merge_counts_and_finds_the_most_frequent():
    pack = lambda rows: [token_alignment._pack(token_alignment.np.array(list(zip(*part)), "u8")) for part in rows]
    code = lambda b, a: b << 32 | a
    runs = [pack([[(code(1, 5), 2), (code(1, 6), 1)], [(code(2, 5), 4)]]), pack([[(code(1, 6), 1), (code(2, 7), 3)]]), []]
    assert [(list(c), list(b)) for c, b in token_alignment.merged_counts(runs)] == [
        ([2, 2, 4], [1, 1, 1]), ([2, 3], [1, 0]), ([], [])]
