"""The reporting date and business thresholds shared by all jobs."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date, timedelta


class PolicyMismatch(ValueError):
    """Stored tables were built with a different reporting date or thresholds than requested."""


@dataclass(frozen=True)
class Policy:
    """Business rule settings that define terms such as "recent", "late" and "churned" for a run.

    Attributes:
        as_of: Used as the current date to make runs reproducible. Later rows are not filtered out.
        recent_days: Length of the trailing window used by the KPI views.
        late_cancel_hours: A cancellation with less notice than this is late.
        churn_days: Days after their last booking at which an inactive member churns.
        first_week_days: Length of the post-signup window for a member's first classes.
        onboarding_days: Length of the post-signup window for the onboarding features.
        retention_span: Days after signup, end exclusive, in which a booking counts as retention.
        activity_windows: Lengths in days of the signup-anchored activity windows.
        frequent_bookings: Number of recent bookings needed for the maximum frequency score.
        price_tier_bounds: Lower bounds of the medium and high price tiers for personal sessions.
        large_class_capacity: Minimum capacity of a large class.
        default_class_minutes: Session duration to use when the class does not specify one.
        crowded_percent: Fill percentage above which a session is crowded.
    """

    as_of: date = date(2024, 7, 1)
    recent_days: int = 30
    late_cancel_hours: int = 24
    churn_days: int = 60
    first_week_days: int = 7
    onboarding_days: int = 30
    retention_span: tuple[int, int] = (30, 60)
    activity_windows: tuple[int, ...] = (7, 30, 90)
    frequent_bookings: int = 8
    price_tier_bounds: tuple[int, int] = (25, 75)
    large_class_capacity: int = 20
    default_class_minutes: int = 60
    crowded_percent: int = 85

    @property
    def recent_from(self) -> date:
        """Start date of the trailing window, which has no upper bound."""
        return self.as_of - timedelta(days=self.recent_days)

    def encoded(self) -> dict[str, object]:
        """Return the settings as a JSON-serializable dict."""
        return asdict(self) | {"as_of": self.as_of.isoformat()}


def decode_settings(settings: Mapping[str, object]) -> dict[str, object]:
    """Restore the Python types of full or partial ``Policy.encoded`` settings read from JSON."""
    decoded = {
        name: tuple(v) if isinstance(v, list) else v for name, v in settings.items()
    }
    return decoded | (
        {"as_of": date.fromisoformat(decoded["as_of"])} if "as_of" in decoded else {}
    )


DEFAULT_POLICY = Policy()
