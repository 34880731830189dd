import sys

from feedworks.cli import main

sys.exit(main())
