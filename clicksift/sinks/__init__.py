"""Writers: CSV audits, atomic delta publication and registry appends."""
