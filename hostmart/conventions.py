"""Configurable business rules for computing the models' metrics."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Conventions:
    """Business rule settings. The defaults keep metrics comparable with legacy reports, including their quirks.

    count_hosts_once: If False, each listing row fans out to every row its host has in the host dimension, which
        skews the marts towards large hosts. If True, the superhost rate is the share of hosts who were ever superhosts.
    one_code_per_name: If False, a listing row is duplicated for every LGA code matching its neighbourhood name.
        If True, the smallest code is used.
    calendar_months: If False, months are sorted and filtered as MM/yyyy strings, so 01/2021 precedes 05/2020, and each
        month is compared with the preceding row. If True, it is compared with the previous calendar month.
    exact_changes: If False, month-over-month changes are truncated to a multiple of 100 percent, and the neighbourhood
        mart reports undefined changes as 0.
    own_value_score: If False, the value score duplicates the communication score.
    suburb_id_padding: Digit used to pad suburb ids to five characters; anything but "0" can cause id collisions.
    """

    count_hosts_once: bool = False
    one_code_per_name: bool = False
    calendar_months: bool = False
    exact_changes: bool = False
    own_value_score: bool = False
    suburb_id_padding: str = "1"


LEGACY_CONVENTIONS = Conventions()
CORRECTED_CONVENTIONS = Conventions(
    count_hosts_once=True,
    one_code_per_name=True,
    calendar_months=True,
    exact_changes=True,
    own_value_score=True,
    suburb_id_padding="0",
)
