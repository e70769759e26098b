"""Datamart plans: store layout, month-range backfills, request serving and the runnable jobs."""
