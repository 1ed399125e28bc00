"""Token alignment against a plain loop over whole texts."""

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from skyrow.llm.align import align_tokenizers, alignment_report
from skyrow.llm.tokenize import tokenizer_path

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
ODD = ["a b", "a b", "a b", None, "", " ", "  ", " a", "a ", "a  b", "über 12 3.4!!\n\n x", "a <|endoftext|> b", "<s>x</s> <unk>", "▁x y",
       "a ▁ b", "日本語 text　x\xa0y", "\x00 a\r\n b", "tab\t\tx  \n y", "😀 ok é é", "x" * 3000, "it's 's  's", "  a   b"]


def plain_rows(docs):
    """All measures by whole-text encoding and sets of token ends."""
    a = Tokenizer.from_file(tokenizer_path(FIRST))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(SECOND))
    encoded, counts = [], Counter()
    for doc_id, text in docs:
        tokens, whole = [], (" " + (text or "")).encode()
        if text:
            ids = a.encode(" " + text, add_special_tokens=False)
            to_byte = {c: i for i, c in enumerate(byte_characters())}
            first = [(i, bytes(to_byte[c] for c in a.id_to_token(i))) for i in ids.ids]
            second = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
                      for i in b.encode(text) for p in [b.id_to_piece(i)]]
            if b"".join(x for _, x in first) == whole == b"".join(x for _, x in second):
                tokens = [first, second]
        sides = []
        for side in tokens:
            end, ends = 0, {}
            for k, (_, x) in enumerate(side):
                end += len(x)
                ends[end] = k
            sides.append(ends)
        common = sorted(set(sides[0]) & set(sides[1])) if sides else []
        links = [(tokens[0][sides[0][e]][0], tokens[1][sides[1][e]][0]) for e in common]
        groups, at = [], (0, 0)
        for e in common:
            to = (sides[0][e] + 1, sides[1][e] + 1)
            groups.append("|".join(",".join(str(i) for i, _ in tokens[s][at[s]:to[s]]) for s in (0, 1)))
            at = to
        counts.update(links)
        encoded.append((doc_id, *([len(t) for t in tokens] or [0, 0]), len(groups), links,
                        hashlib.sha256(";".join(groups).encode()).hexdigest() if tokens else ""))
    top = {}
    for (_, j), c in counts.items():
        top[j] = max(top.get(j, 0), c)
    return [(str(d), n_a, n_b, g, len(l), sum(counts[p] == top[p[1]] for p in l), sum(counts[p] for p in l), sha)
            for d, n_a, n_b, g, l, sha in encoded]


def byte_characters():
    """The character of each byte in a byte-level vocabulary, as the tokenizers library maps it."""
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    one = {b: level.pre_tokenize_str(chr(b))[0][0] for b in range(128)}
    # the second byte of U+0080 to U+00BF runs over 0x80 to 0xBF; first bytes of other characters give the rest
    for c in [*range(128, 192), *range(192, 0x800, 64), *range(0x800, 0x10000, 4096), *range(0x10000, 0x110000, 0x40000)]:
        if not 0xD800 <= c < 0xE000:
            data = chr(c).encode()
            one.update(zip(data, level.pre_tokenize_str(chr(c))[0][0]))
    return [one.get(b, "￿" + str(b)) for b in range(256)]


def as_rows(frame):
    return sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in frame.collect())


def test_odd_texts_match_a_plain_loop(spark):
    docs = [*enumerate(ODD), (3, "twice"), (3, "twice"), (None, "a b")]
    table = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, n_a int, key string").repartition(3)
    assert as_rows(align_tokenizers(table, tokenizer_path(FIRST), tokenizer_path(SECOND))) == sorted(plain_rows(docs))


@pytest.mark.parametrize("where", ["false", "text is null"])
def test_tables_without_texts(spark, where):
    table = spark.createDataFrame([(1, None), (2, "a")], "doc_id long, text string").where(where)
    rows = as_rows(align_tokenizers(table, tokenizer_path(FIRST), tokenizer_path(SECOND)))
    assert rows == [("1", 0, 0, 0, 0, 0, 0, "")] * table.count()


def test_report_matches_a_plain_loop(spark, data_root):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    assert as_rows(alignment_report(spark, f"{data_root}/sf0.001")) == sorted(plain_rows(docs))
