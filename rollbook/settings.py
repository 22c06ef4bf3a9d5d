"""Organization-specific configuration for the metrics."""

from dataclasses import dataclass, replace
from datetime import date

Rules = tuple[tuple[str, tuple[str, ...]], ...]

# Strings that spreadsheets and data tools use to represent null.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Free email provider domains, which do not identify an employer.
FREE_MAIL_DOMAINS = (
    "gmail.com",
    "googlemail.com",
    "yahoo.com",
    "yahoo.co.uk",
    "yahoo.fr",
    "yahoo.de",
    "yahoo.es",
    "yahoo.it",
    "yahoo.co.in",
    "yahoo.com.au",
    "yahoo.ca",
    "ymail.com",
    "rocketmail.com",
    "hotmail.com",
    "hotmail.co.uk",
    "hotmail.fr",
    "hotmail.de",
    "outlook.com",
    "outlook.fr",
    "outlook.de",
    "live.com",
    "live.co.uk",
    "live.fr",
    "msn.com",
    "icloud.com",
    "me.com",
    "mac.com",
    "aol.com",
    "protonmail.com",
    "protonmail.ch",
    "pm.me",
    "mail.com",
    "gmx.com",
    "gmx.net",
)

# Role families and the substrings to match in a lowercased job title, in priority order.
ROLE_RULES: Rules = (
    (
        "Developer / Engineer",
        ("developer", "engineer", "sde", "swe", "programmer", "coder"),
    ),
    ("Security", ("security", "appsec", "devsec", "infosec", "cyber", "soc analyst")),
    (
        "Manager / Director",
        ("manager", "director", "head of", "vp ", "vice president", "team lead"),
    ),
    ("Architect", ("architect",)),
    (
        "Platform / Cloud / Ops",
        ("platform", "cloud", "devops", "sre", "infrastructure", "ops"),
    ),
    (
        "Consultant / Sales",
        ("consultant", "sales", "account", "presale", "business development"),
    ),
    (
        "Executive / C-Suite",
        ("executive", "cto", "ceo", "ciso", "chief", "president", "founder"),
    ),
    ("IT Support / Ops", ("support", "helpdesk", "it ops", "sysadmin")),
    ("Data / Analytics", ("analyst", "data ", "bi ", "intelligence", "scientist")),
)

# Staff departments and the substrings to match in an email's local part, in priority order.
DEPARTMENT_RULES: Rules = (
    ("CE Team", ("ce.", "ceteam", "customer.eng")),
    ("Customer Success", ("cs.", "customer.success", ".csm", "custsucc")),
    ("G&A", ("finance", "legal", "hr.", "people.", "recruit", "talent", "ga.")),
    ("Marketing", ("marketing", "mktg", "content.", "demand")),
    ("P&T", ("product.", "p&t", ".pt.", "engineering", "eng.", "r&d")),
    ("Sales", ("sales", ".ae.", "sdr", "bdr", "revenue", "account.exec")),
)


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    Attributes:
        internal_domain: Email domain of the organization's own staff.
        cutover: Platform migration date. Users with an access after the start of this day are active.
        as_of: End date of the current week, month and year periods; ``None`` means today.
        missing_tokens: Strings treated as null when they match the entire value.
        time_formats: Fallback Spark datetime patterns for non-ISO timestamps.
        consumer_domains: Email domains that do not identify a company. Used unless a job is given a lookup table.
        role_rules: Ordered (role family, substrings) pairs.
        department_rules: Ordered (department, substrings) pairs.
        default_department: Department assigned to staff when no rule matches.
        company_windows: (name, trailing days) pairs for the company tab; ``None`` means all time.
        recent_window: Name of the company window used for the leaderboard of recently active companies.
        min_enrollments_for_rate: Minimum enrollments for a company to be ranked by completion rate.
        min_users_for_intensity: Minimum users for a company to be ranked by enrollments per user.
        bulk_threshold: Minimum zero-progress enrollments for a user to count as bulk-enrolled.
    """

    internal_domain: str = "corp.example"
    cutover: date = date(2024, 5, 12)
    as_of: date | None = None
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    time_formats: tuple[str, ...] = ()
    consumer_domains: tuple[str, ...] = FREE_MAIL_DOMAINS
    role_rules: Rules = ROLE_RULES
    department_rules: Rules = DEPARTMENT_RULES
    default_department: str = "Internal"
    company_windows: tuple[tuple[str, int | None], ...] = (
        ("all", None),
        ("last24", 730),
        ("last90", 90),
    )
    recent_window: str = "last90"
    min_enrollments_for_rate: int = 15
    min_users_for_intensity: int = 5
    bulk_threshold: int = 5

    def __post_init__(self):
        if ("all", None) not in self.company_windows:
            raise ValueError("company_windows must include ('all', None)")
        if dict(self.company_windows).get(self.recent_window) is None:
            raise ValueError(
                f"recent_window {self.recent_window!r} is no trailing company window"
            )

    def pinned(self) -> "Settings":
        """Return a copy with ``as_of`` fixed, so that a run spanning midnight uses a single date."""
        return replace(self, as_of=self.report_day)

    def with_recent_days(self, days: int) -> "Settings":
        """Return a copy with the recent window's length set to ``days`` and its name unchanged."""
        windows = dict(self.company_windows) | {self.recent_window: days}
        return replace(self, company_windows=tuple(windows.items()))

    @property
    def report_day(self) -> date:
        """The as-of date, or today if it is not set."""
        return self.as_of or date.today()

    @property
    def window_names(self) -> tuple[str, ...]:
        """The names of the company windows."""
        return tuple(name for name, _ in self.company_windows)

    @property
    def recent_days(self) -> int:
        """Length of the recent window in days."""
        return dict(self.company_windows)[self.recent_window]


DEFAULT_SETTINGS = Settings()
