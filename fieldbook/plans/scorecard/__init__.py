"""The reviewer scorecard, its underlying measures and supporting reports."""
