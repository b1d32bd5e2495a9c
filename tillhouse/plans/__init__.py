"""Invoice business rules and reports, implemented as DataFrame transformations."""
