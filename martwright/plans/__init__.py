"""The marketplace models and analyses, and the batch jobs that load, build, validate and export them."""
