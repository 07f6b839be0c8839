"""Tests for the training data operators. All text, names, numbers and credentials in these tests are synthetic."""
