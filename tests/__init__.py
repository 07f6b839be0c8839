"""Library test suite. Tests that use the shared datasets require ``TEST_DATA_DIR`` to point to their directory."""
