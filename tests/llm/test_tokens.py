"""Token ids of texts with many different words."""

import os

import pyarrow as pa

from sectorflow.llm.tokens import TextEncoder


def test_the_tokenizer_is_given_little_at_once():
    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer, self.most = tokenizer, 0

        def encode_batch_fast(self, texts, **options):
            self.most = max(self.most, sum(map(len, texts)))
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain = encoder.tokenizer
    encoder.tokenizer = watched = Watched(plain)
    texts = [" ".join(f"w{k}x{i}" for i in range(1000)) for k in range(100)]
    ids, offsets = encoder.encode(pa.array(texts))
    assert watched.most < 200_000
    for k in (0, 50, 99):
        assert ids[offsets[k]:offsets[k + 1]].tolist() == plain.encode(texts[k], add_special_tokens=False).ids
