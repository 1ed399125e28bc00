"""Reports, audits and jobs, as DataFrame plans over the stored table and the landing area."""
