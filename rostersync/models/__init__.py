"""Models for account ownership, post eligibility, early attrition and access recommendations."""
