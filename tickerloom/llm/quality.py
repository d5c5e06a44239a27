"""Quality rules, run as a cascade that stops at the first rule a text fails.

Each rule is timed on a sample, and the rules are ordered by rejections per second, so that cheap,
decisive ones spare the work of the others. The order changes the cost, never the verdict.
"""

import re
import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickerloom.llm.rows import text_bytes

# Characters of markup, tables and decoration.
SYMBOLS = b"#*$%&|<>"

# Common English terms of abuse.
INSULTS = frozenset(
    b"""asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag stupid trash worthless""".split()
)

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_PUNCTUATION = string.punctuation.encode()
_WORD_WITHOUT_LETTER = re.compile(rb"\s[^\sA-Za-z\x80-\xff]++(?!\S)")


class Text:
    """A UTF-8 text whose measures are computed when first asked for.

    Words are runs of anything but ASCII white space.
    """

    def __init__(self, data: bytes):
        self.data = data

    def count_of(self, characters: bytes) -> int:
        """How many of the text's bytes are among the given ASCII characters."""
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.data.decode(errors="replace")) - self.count_of(b" \t\n\v\f\r")

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any occurrence of a three-word window that occurs twice or more."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        repeated = {window for window, count in Counter(windows).items() if count > 1}
        starts = (
            [at for at, window in enumerate(windows) if window in repeated]
            if repeated
            else []
        )
        return len({at + step for at in starts for step in range(3)})


Rule = Callable[[Text], bool]


def too_short(text: Text) -> bool:
    """Fewer than 50 words."""
    return text.n_words < 50


def repeated_phrases(text: Text) -> bool:
    """Over half of the words lie in repeated three-word windows."""
    return 2 * text.n_repeat_words > text.n_words


def repeated_lines(text: Text) -> bool:
    """Over 30% of the lines, holding over 20% of the bytes, repeat an earlier line."""
    if text.n_dup_lines <= 0.3 * len(text.lines):
        return False
    return sum(map(len, set(text.lines))) < 0.8 * sum(map(len, text.lines))


def odd_word_length(text: Text) -> bool:
    """The mean word has fewer than 3 or more than 12 characters."""
    return not 3 * text.n_words <= text.word_chars <= 12 * text.n_words


def many_symbols(text: Text) -> bool:
    """More than one symbol to ten words."""
    return text.n_symbols > 0 and 10 * text.n_symbols > text.n_words


def shouting(text: Text) -> bool:
    """More of the ASCII letters are capitals than not."""
    return text.count_of(_UPPER) > text.count_of(_LOWER)


def few_letters(text: Text) -> bool:
    """Over a fifth of the words consist of ASCII digits and signs alone."""
    return 5 * len(_WORD_WITHOUT_LETTER.findall(b" " + text.data)) > text.n_words


def abusive(text: Text) -> bool:
    """At least two insults, and at least one in 500 words."""
    bare_words = text.data.lower().translate(None, _PUNCTUATION).split()
    return sum(map(INSULTS.__contains__, bare_words)) >= max(2, len(bare_words) / 500)


DEFAULT_RULES = (
    too_short,
    repeated_phrases,
    repeated_lines,
    odd_word_length,
    many_symbols,
    shouting,
    few_letters,
    abusive,
)


@dataclass(frozen=True)
class RuleProfile:
    """What a rule did on the sample: the share that it rejected, and its mean seconds per text."""

    rule: Rule
    rejection: float
    cost: float

    @property
    def rank(self) -> float:
        return self.rejection / max(self.cost, 1e-9)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[RuleProfile]:
    """Try each rule alone on about ``sample_rows`` texts; return them best first.

    Among rules that rejected nothing the cheapest comes first. Without rows the order is as given.
    """

    def try_rules(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            for number, rule in enumerate(rules):
                started = time.thread_time()
                rejected = sum(bool(rule(Text(data))) for data in texts)
                outcome = [number, len(texts), rejected, time.thread_time() - started]
                yield pa.record_batch(
                    [[x] for x in outcome], ["rule", "n", "rejected", "seconds"]
                )

    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    trials = (
        docs.sample(fraction=fraction, seed=seed)
        .select(text_bytes().alias("text"))
        .mapInArrow(try_rules, "rule long, n long, rejected long, seconds double")
        .groupBy("rule")
        .agg(F.sum("rejected") / F.sum("n"), F.sum("seconds") / F.sum("n"))
    )
    measured = {number: figures for number, *figures in trials.collect()}
    profiles = [
        RuleProfile(rule, *measured.get(n, (0.0, 0.0))) for n, rule in enumerate(rules)
    ]
    return sorted(profiles, key=lambda profile: (-profile.rank, profile.cost))


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule], measures: Sequence[str] = ()
) -> DataFrame:
    """Add the struct ``quality`` as :func:`judge_quality` does, with the rules in this order."""
    verdict = [("kept", pa.bool_()), ("rejected_by", pa.string())]
    result = pa.struct(verdict + [(name, pa.int64()) for name in measures])

    def judge(text: Text) -> tuple:
        failed = next((rule.__name__ for rule in rules if rule(text)), None)
        return failed is None, failed, *(getattr(text, name) for name in measures)

    @F.arrow_udf(from_arrow_type(result))
    def cascade(texts: pa.Array) -> pa.Array:
        return pa.array([judge(Text(data.as_py())) for data in texts], result)

    # The mark keeps Spark from running the cascade a second time for a filter on its result.
    return docs.withColumn("quality", cascade.asNondeterministic()(text_bytes()))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add the struct ``quality``: ``kept``, ``rejected_by`` and any ``measures`` of :class:`Text`.

    ``rejected_by`` is the first rule that failed, so for a text with several faults it depends on
    the measured order. Measures that are asked for are computed for rejected texts too.

    Every row is judged on its own whole text, without a shuffle, so repeated rows and null ids pass
    through. A null text is an empty one, an empty table stays empty, and a column that is already
    called ``quality`` is replaced.
    """
    ordered = [profile.rule for profile in profile_rules(docs, rules, sample_rows)]
    return apply_rules(docs, ordered, measures)
