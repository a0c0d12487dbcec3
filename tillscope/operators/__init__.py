"""Shop reports and business rules, implemented as DataFrame transformations."""
