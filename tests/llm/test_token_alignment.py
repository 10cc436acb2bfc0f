"""Token alignment against a plain comparison of token ends."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from rows import ODD, documents, none, sentence
from triplane.llm import token_alignment

TEXTS = ["Hello world, it's 2024!", "naïve Straße 😀 <|endoftext|> <s> </s>", "  two  spaces\n\n\tand tabs ",
         "▁ already there", "\u0000 \u007f", "ﬁne ½ Å", "don't don't don't"]


@pytest.fixture(scope="module")
def tokenizers():
    return token_alignment.Tokenizers(os.environ["TOKENIZER_DIR"])


def plain_alignment(tokenizers, texts):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    tokenizers.load()
    rows, counts = [], Counter()
    for text in texts:
        a = reference.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tokenizers.b.encode(text) if text else []
        joined = {b"".join(known[i] for i in ids) for known, ids in zip(tokenizers.bytes, (a, b))}
        if joined != {(" " + (text or "")).encode()}:
            a, b = [], []
        groups, links = [], []
        while a:
            one, two, ends = [a.pop(0)], [b.pop(0)], lambda k, ids: sum(len(tokenizers.bytes[k][i]) for i in ids)
            while ends(0, one) != ends(1, two):
                if ends(0, one) < ends(1, two):
                    one.append(a.pop(0))
                else:
                    two.append(b.pop(0))
            groups.append((one, two))
            links.append((one[-1], two[-1]))
        counts.update(links)
        rows.append((groups, links))
    best = defaultdict(int)
    for (_, second), n in counts.items():
        best[second] = max(best[second], n)
    written = [";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups) for groups, _ in rows]
    return [(sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
             sum(counts[pair] == best[pair[1]] for pair in links), sum(counts[pair] for pair in links),
             sha256(text.encode()).hexdigest() if groups else "") for text, (groups, links) in zip(written, rows)]


@pytest.mark.parametrize("frequent_pairs", [1_000, 3, 0])
def test_alignment(spark, tokenizers, frequent_pairs):
    texts = TEXTS + [sentence(k, 40) for k in range(5)] + [t for _, t, _ in ODD]
    rows = [(k, t, None) for k, t in enumerate(texts)]
    got = token_alignment.align_tokens(documents(spark, rows), tokenizers, frequent_pairs).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == plain_alignment(tokenizers, texts)


def test_alignment_of_no_rows(none, tokenizers):
    assert token_alignment.align_tokens(none, tokenizers).count() == 0
