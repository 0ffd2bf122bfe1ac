SELECT *, NULL::TIMESTAMPTZ AS closed_at, TIMESTAMPTZ '2024-03-01 06:00:00+00' AS fetched_at
FROM legacy_issues
