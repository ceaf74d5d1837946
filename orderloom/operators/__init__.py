"""``DataFrame -> DataFrame`` transformations: generic building blocks and core business logic."""
