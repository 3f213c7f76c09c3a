"""What counts as a letter when texts are cut into words."""

import pyarrow as pa
import pytest

from wardline.llm.language import words
from wardline.llm.textbatch import text_bytes


@pytest.mark.parametrize("text, want", [
    ("ⵜⴰⵎⴰ ⲁⲃ, ⰰⰱ 𞤀𞤣! 𝐛𝐨", ["ⵜⴰⵎⴰ", "ⲁⲃ", "ⰰⰱ", "𞤀𞤣", "𝐛𝐨"]), ("हिन्दी में", ["हिन्दी", "में"]), ("été 中文。", ["été", "中文"]),
    ("3 × 4", []), ("、。「」", []), ("😀 ❤\ufe0f 5\u0301", []), ("", []),
])
def test_words_are_runs_of_letters(text, want):
    data, bounds = text_bytes(pa.array(["é", text, "b"]))
    starts, ends, kinds, first, letters = words(data, bounds)
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends)] == ["é", *want, "b"]
    assert first.tolist() == [0, 1, 1 + len(want), 2 + len(want)] and kinds.all()
    assert (letters > 0).sum() == (ends - starts).sum()
