"""Feed configuration: file-to-table routing and the columns promoted to the silver layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# (file name substring, target bronze table) pairs. The first match wins.
DEFAULT_ROUTES = (
    ("North Applicant Status Export", "badges_north"),
    ("South Applicant Status Export", "badges_south"),
    ("East Applicant Status Export", "badges_east"),
    ("West Applicant Status Export", "badges_west"),
    ("Contract Roster", "contract_roster"),
)

# Roster columns included in the silver contracts table.
CONTRACT_COLUMNS = (
    "id",
    "account_no",
    "contract_status",
    "begin_date",
    "expire_date",
    "justify",
    "description",
)


@dataclass(frozen=True)
class FeedConfig:
    """Feed settings for a deployment.

    Attributes:
        routes: ordered (file name substring, target bronze table) pairs.
        contract_table: the bronze table that holds the contract roster.
        contract_columns: the roster columns to promote to silver; empty keeps all of them.
        badge_prefix: the name prefix that identifies badge tables; the rest of the name is the mission area.
        trim: whether to trim spaces in silver. If disabled, a padded code such as ``'A '`` is not recognized.
        date_formats: additional Spark datetime patterns for contract dates, such as ``d-MMM-yyyy``.
    """

    routes: tuple[tuple[str, str], ...] = DEFAULT_ROUTES
    contract_table: str = "contract_roster"
    contract_columns: tuple[str, ...] = CONTRACT_COLUMNS
    badge_prefix: str = "badges_"
    trim: bool = True
    date_formats: tuple[str, ...] = ()

    @classmethod
    def from_settings(cls, settings: Mapping) -> FeedConfig:
        """Build a config from parsed JSON, where ``routes`` is an object. Missing keys use their defaults."""
        overrides = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        return cls(
            **overrides
            | {"routes": tuple(dict(settings.get("routes", DEFAULT_ROUTES)).items())}
        )

    @property
    def tables(self) -> tuple[str, ...]:
        """The distinct bronze table names, in route order."""
        return tuple(dict.fromkeys(table for _, table in self.routes))

    @property
    def badge_tables(self) -> tuple[str, ...]:
        """The bronze tables that feed the silver badges table."""
        return tuple(
            table for table in self.tables if table.startswith(self.badge_prefix)
        )

    def mission_area(self, table: str) -> str:
        """Derive the mission area from a badge table name, e.g. ``NORTH`` from ``badges_north``."""
        return table.removeprefix(self.badge_prefix).upper()


DEFAULT_FEEDS = FeedConfig()
