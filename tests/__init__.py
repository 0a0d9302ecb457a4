"""Tests for the tillhouse package."""
