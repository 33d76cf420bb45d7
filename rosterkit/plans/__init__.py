"""The provider curation composed from the operators, and its jobs."""
