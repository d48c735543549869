"""p-values against closed forms for one, two and very many degrees of freedom."""

import math

import pytest

from ledgerlens.operators.linalg import t_two_sided_p


@pytest.mark.parametrize("t", [0.0, 0.3, -1.7, 4.0, 9.0])
def test_student_t(t):
    assert t_two_sided_p(t, 1) == pytest.approx(1 - 2 * math.atan(abs(t)) / math.pi, abs=1e-12)
    assert t_two_sided_p(t, 2) == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t), abs=1e-12)
    assert t_two_sided_p(t, 10**8) == pytest.approx(math.erfc(abs(t) / math.sqrt(2)), abs=1e-7)
