"""Tests for couponworks."""
