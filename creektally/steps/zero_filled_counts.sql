SELECT globalid, coalesce(intNumCarcasses, 0) AS intNumCarcasses, intCountedLast FROM classified
