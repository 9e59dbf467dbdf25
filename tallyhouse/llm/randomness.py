"""Three statistical tests of the hypothesis that a token was drawn uniformly from the alphabet of its encoding."""

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# English letters in descending order of frequency. Binning adjacent letters separates words from random strings.
_LETTERS_BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"
_MIN_EXPECTED_PER_CELL = 5


@dataclass(frozen=True)
class Encoding:
    """An alphabet defined by its character classes. A ``narrow`` encoding is inferred only if every class appears."""

    name: str
    classes: tuple[str, ...]
    narrow: bool = False

    def fits(self, characters: set[str]) -> bool:
        """Return whether a token with these characters could use this encoding."""
        class_counts = [
            len(characters.intersection(char_class)) for char_class in self.classes
        ]
        return sum(class_counts) == len(characters) and (
            all(class_counts) or not self.narrow
        )


ENCODINGS = (
    Encoding("hex", (digits, "abcdef"), narrow=True),
    Encoding("upper_hex", (digits, "ABCDEF"), narrow=True),
    Encoding("base32", (ascii_uppercase, "234567"), narrow=True),
    Encoding("base36", (digits, ascii_lowercase), narrow=True),
    Encoding("upper_base36", (digits, ascii_uppercase), narrow=True),
    Encoding("base62", (ascii_uppercase, ascii_lowercase, digits)),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/")),
    Encoding("base64url", (ascii_uppercase, ascii_lowercase, digits + "-_")),
    Encoding("mixed", (ascii_uppercase, ascii_lowercase, digits + "+/-_")),
)


def infer_encoding(token: str) -> Encoding:
    """Return the encoding with the smallest alphabet that fits a token of letters, digits and ``+/-_``."""
    characters = set(token)
    return next(encoding for encoding in ENCODINGS if encoding.fits(characters))


def p_values(token: str, encoding: Encoding) -> tuple[float, float, float]:
    """Return the p-values of the uniformity, runs and serial correlation tests for a token."""
    alphabet = "".join(encoding.classes).encode()
    values = np.frombuffer(
        token.encode().translate(
            bytes.maketrans(alphabet, bytes(range(len(alphabet))))
        ),
        np.uint8,
    )
    class_ids = np.repeat(
        np.arange(len(encoding.classes)),
        [len(char_class) for char_class in encoding.classes],
    )[values]
    return (
        _uniformity_test(token, encoding),
        _runs_test(class_ids),
        _serial_correlation_test(values),
    )


def combined_p_value(token: str, encoding: Encoding) -> float:
    """Combine the p-values of the three tests using Simes's method."""
    sorted_p_values = sorted(p_values(token, encoding))
    return min(
        p_value * len(sorted_p_values) / rank
        for rank, p_value in enumerate(sorted_p_values, 1)
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return P(X >= ``statistic``) for a chi-squared variable X with ``dof`` degrees of freedom."""
    half_stat = statistic / 2
    if half_stat <= 0:
        return 1.0
    exponents = (dof / 2 - step for step in range(1, dof // 2 + 1))
    series = sum(
        math.exp(k * math.log(half_stat) - half_stat - math.lgamma(k + 1))
        for k in exponents
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half_stat)))


def _uniformity_test(token: str, encoding: Encoding) -> float:
    """Run Pearson's chi-squared test. Longer tokens use finer cells, from whole classes down to single characters."""
    expected_per_char = len(token) / sum(map(len, encoding.classes))
    terms = []
    for char_class in encoding.classes:
        sorted_chars = sorted(
            char_class,
            key=lambda character: _LETTERS_BY_FREQUENCY.find(character.lower()),
        )
        num_cells = min(
            max(int(expected_per_char * len(char_class) / _MIN_EXPECTED_PER_CELL), 1),
            len(char_class),
        )
        for i in range(num_cells):
            cell = sorted_chars[
                i
                * len(char_class)
                // num_cells : (i + 1)
                * len(char_class)
                // num_cells
            ]
            expected = expected_per_char * len(cell)
            terms.append((sum(map(token.count, cell)) - expected) ** 2 / expected)
    return chi_squared_tail(sum(terms), len(terms) - 1)


def _runs_test(class_ids: np.ndarray) -> float:
    """Run the multi-category Wald-Wolfowitz runs test on a sequence of character classes."""
    length = float(len(class_ids))
    counts = np.bincount(class_ids).astype(float)
    squares = (counts**2).sum()
    cubes = (counts**3).sum()
    variance = (
        (squares * (squares + length * (length + 1)) - 2 * length * cubes - length**3)
        / length**2
        / (length - 1)
    )
    if counts.max() == length or variance <= 0:
        return 1.0
    runs = 1 + np.count_nonzero(np.diff(class_ids))
    expected = length + 1 - squares / length
    return _two_sided_p_value(max(abs(runs - expected) - 0.5, 0) / math.sqrt(variance))


def _serial_correlation_test(values: np.ndarray) -> float:
    """Test the lag-1 autocorrelation of the character values."""
    centred = values - values.mean()
    sum_of_squares = centred @ centred
    if sum_of_squares == 0:
        return 0.0
    return _two_sided_p_value(
        (centred[:-1] @ centred[1:] / sum_of_squares + 1 / len(values))
        * math.sqrt(len(values))
    )


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
