"""Whole tables: feature tables and their variants, reports, checks, exports, sketches and regressions."""
