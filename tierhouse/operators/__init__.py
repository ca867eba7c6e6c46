"""Generic DataFrame transformations, independent of the incident data model."""
