"""SQL predicates and derived values for typed enrollment rows, shared by filters and aggregates."""

from rollbook.functions.text import not_blank
from rollbook.schema import COMPLETED, ENROLLED, IN_PROGRESS
from rollbook.settings import Settings

IS_COMPLETED = f"(status = '{COMPLETED}')"
IS_IN_PROGRESS = f"(status = '{IN_PROGRESS}')"
IS_ENROLLED_ONLY = f"(status = '{ENROLLED}')"
IS_NEVER_STARTED = f"({IS_ENROLLED_ONLY} AND progress = 0)"
IS_MOBILE = "(mobile = 'YES')"
IS_EXTERNAL = "(NOT is_internal)"

HAS_USER = "(username IS NOT NULL)"
HAS_COURSE = "(course IS NOT NULL)"
HAS_PAIR = f"({HAS_USER} AND {HAS_COURSE})"
IS_LEARNER = f"({IS_EXTERNAL} AND {HAS_USER})"
HAS_COMPANY = f"({IS_EXTERNAL} AND {not_blank('company_enriched')})"

AUDIENCE = "IF(is_internal, 'internal', 'external')"
COHORT = "IF(is_active, 'active', 'legacy')"

# Wall-clock seconds from enrollment to completion; null if incomplete, missing a date or negative.
COMPLETION_SECONDS = f"""IF({IS_COMPLETED} AND completion_date >= enrollment_date,
                            bigint(completion_date - enrollment_date), NULL)"""


def on_cutover_day(settings: Settings) -> str:
    """Check whether the enrollment date is the platform cutover date; false if it is null."""
    return f"(date(enrollment_date) <=> DATE '{settings.cutover}')"


def has_activity_after_cutover(visit_time: str, settings: Settings) -> str:
    """Check that the row has a username and ``visit_time`` is after the start of the cutover day."""
    return f"({HAS_USER} AND coalesce({visit_time} > TIMESTAMP_NTZ '{settings.cutover}', false))"
