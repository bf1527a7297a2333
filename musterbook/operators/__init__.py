"""Generic DataFrame transformations, independent of contract, badge and account logic."""
